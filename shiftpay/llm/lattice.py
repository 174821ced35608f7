"""Word tokenization over a relational lattice: substrings, an equi-join and Viterbi decoding.

Summing a BPE model's scores would not reproduce the encoding it was trained with. Instead, a
path's gain is the list of all merges inside its pieces, earliest first, and gains are compared
lexicographically. The best path is then exactly the greedy encoding: at the first merge where
another path differs, both have the same symbols, and the greedy encoder applies every available
merge, so the greedy path is the one that contains that merge and has the higher gain.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shiftpay.llm.piece_model import PieceModel
from shiftpay.toolkit.frames import extend, summarize

_POSITION_BITS = 32
_EDGE_SCHEMA = "struct<stop: int, start: int, id: int, gain: array<bigint>>"
_PATH_SCHEMA = f"struct<gain: array<bigint>, last: {_EDGE_SCHEMA}>"
_GAIN_BEFORE = "state.paths[edge.start].gain"
_GAIN_ADDED = "transform(edge.gain, merge -> merge - edge.start)"
_GAIN_AFTER = f"sort_array(flatten(array({_GAIN_BEFORE}, {_GAIN_ADDED})), false)"

# Edges are sorted by end position. For each end, the single-character edge (no merges) comes last.
# `paths` holds the best path to each finalized position, and `best` the best so far to the next one.
_VITERBI = f"""aggregate(
    edges,
    cast(struct(array(struct(array(), null)), null) AS struct<paths: array<{_PATH_SCHEMA}>, best: {_PATH_SCHEMA}>),
    (state, edge) -> if(
        edge.start + 1 < edge.stop,
        named_struct(
            'paths', state.paths,
            'best', greatest(state.best, named_struct('gain', {_GAIN_AFTER}, 'last', edge))),
        named_struct(
            'paths', array_append(
                state.paths, greatest(state.best, named_struct('gain', {_GAIN_BEFORE}, 'last', edge))),
            'best', null)),
    state -> aggregate(
        reverse(state.paths.last),
        cast(array() AS array<{_EDGE_SCHEMA}>),
        (path, edge) -> if(size(path) = 0 OR edge.stop = path[0].start, array_prepend(path, edge), path)))"""


def tokenize_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of each distinct row's ``word``, whose characters must all be in the vocabulary.

    The piece table is broadcast; its size is fixed by the model. Input already partitioned by
    ``word`` is not shuffled. Viterbi decoding is quadratic in the word length.
    """
    piece_rows = [
        {
            "piece": piece,
            "id": piece_id,
            "gain": [-(rank << _POSITION_BITS) - stop for rank, stop in merges],
        }
        for piece, piece_id, merges in model.pieces()
    ]
    max_piece_length = max(len(row["piece"]) for row in piece_rows)
    schema = "piece string, id int, gain array<bigint>"
    pieces = broadcast(
        words.sparkSession.createDataFrame(pa.Table.from_pylist(piece_rows), schema)
    )

    end_positions = extend(words, stop="explode(sequence(1, length(word)))")
    spans = extend(
        end_positions,
        start=f"explode(sequence(greatest(stop - {max_piece_length}, 0), stop - 1))",
    )
    edges = extend(spans, piece="substring(word, start + 1, stop - start)").join(
        pieces, "piece"
    )
    sorted_edges = "sort_array(collect_list(struct(stop, start, id, gain)))"
    return extend(
        summarize(edges, words.columns, edges=sorted_edges), ids=f"{_VITERBI}.id"
    ).drop("edges")
