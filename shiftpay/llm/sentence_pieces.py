"""SentencePiece encoding and decoding of whole documents.

The lattice tokenizes each distinct word in the corpus once. To join the token IDs back to the
texts without shuffling one row per word, documents are grouped into blocks. Each block stores its
texts as compressed indices into its own word dictionary, and sends that dictionary, as one request
per hash bucket, to the partitions holding the tokenized words. Responses preserve request order.
Each block requests a word only once, regardless of its frequency.
"""

from __future__ import annotations

import json
from base64 import b64encode
from collections import defaultdict
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    array_join,
    from_json,
    get,
    lit,
    make_valid_utf8,
    startswith,
    substr,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from xxhash import xxh3_64_intdigest

from shiftpay.llm.batches import (
    Batches,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    run_bounds,
    slice_by_bytes,
    encode_utf8,
)
from shiftpay.llm.documents import with_doc_key, with_results
from shiftpay.llm.lattice import tokenize_words
from shiftpay.llm.piece_model import PieceModel
from shiftpay.toolkit.skew import shuffle_partitions

BLOCK_BYTES = 32 << 20
MAX_LATTICE_WORD_LENGTH = 128

# Bucket addresses are non-negative and block addresses are negative. Requests and responses set
# `bucket`, document messages set `columns`, and a block's word index message sets neither.
_MESSAGE_SCHEMA = (
    "address int, block bigint, bucket int, payload binary, columns binary"
)
_ARROW_MESSAGE_SCHEMA = pa.schema(
    dict(
        address=pa.int32(),
        block=pa.int64(),
        bucket=pa.int32(),
        payload=pa.binary(),
        columns=pa.binary(),
    )
)
_BLOCKS_PER_TASK = 1_000_003
_SLICES_PER_BLOCK = 32


def encode(
    docs: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the model's encoding without BOS and EOS tokens.

    Out-of-vocabulary characters use byte fallback. Words too long for the lattice are merged
    directly, with the same result. Null and empty texts produce no IDs. Duplicate rows, extra
    columns and empty DataFrames follow the package conventions.
    """
    # Sort so that a retried task builds the same blocks.
    keyed_df = (
        with_doc_key(docs)
        .withColumn("text", encode_utf8("text"))
        .sortWithinPartitions("doc")
    )
    schema = StructType(
        [*keyed_df.drop("text").schema, StructField("ids", ArrayType(IntegerType()))]
    )
    num_partitions = 2 * shuffle_partitions(docs)
    id_type = model.id_type
    terminator_id = model.unknown_id

    def build_responses(requests: pa.Table, tokenized_words: pa.Table) -> pa.Table:
        return _build_responses(model, requests, tokenized_words)

    def assemble_documents(messages: pa.Table, responses: pa.Table) -> pa.Table:
        arrow_schema = to_arrow_schema(schema)
        batches = _assemble_documents(id_type, terminator_id, messages, responses)
        return pa.Table.from_batches(
            (batch.cast(arrow_schema) for batch in batches), arrow_schema
        )

    def group_by_address(df: DataFrame) -> GroupedData:
        # Fresh column IDs avoid ambiguous references when both sides of a cogroup share a source.
        return (
            df.repartitionById(num_partitions, "address")
            .toDF(*df.columns)
            .groupBy("address")
        )

    # All three consumers of the messages reuse the same shuffle.
    messages_df = keyed_df.mapInArrow(
        partial(_dispatch_blocks, model, num_partitions, block_bytes), _MESSAGE_SCHEMA
    )
    partitioned_df = messages_df.repartitionById(num_partitions, "address")
    requested_df = partitioned_df.mapInArrow(
        _extract_requested_words, "word string, address int"
    )
    words_df = (
        requested_df.where(f"length(word) <= {MAX_LATTICE_WORD_LENGTH}")
        .repartition(num_partitions, "word")
        .distinct()
    )
    tokenized_df = tokenize_words(words_df.sortWithinPartitions("word"), model)

    responses_df = (
        group_by_address(messages_df)
        .cogroup(group_by_address(tokenized_df))
        .applyInArrow(build_responses, _MESSAGE_SCHEMA)
    )
    encoded_df = (
        group_by_address(messages_df)
        .cogroup(group_by_address(responses_df))
        .applyInArrow(assemble_documents, schema)
    )
    return with_results(docs, encoded_df, text="null", token_ids="ids").drop("text")


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token IDs to text.

    Control tokens are dropped, and unknown or null IDs become the model's unknown placeholder.
    A null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD. Decoding reverses
    encoding up to the model's normalization, which turns its whitespace marker into a space.
    """
    # A byte piece may not be valid UTF-8 on its own, but Spark concatenates strings as raw bytes.
    surfaces_json = json.dumps(
        [b64encode(surface).decode() for surface in model.surfaces()]
    )
    surfaces = from_json(lit(surfaces_json), "array<binary>").cast("array<string>")
    pieces = transform(token_ids, lambda token_id: get(surfaces, token_id))
    joined = encode_utf8(
        array_join(pieces, "", model.surfaces()[model.unknown_id].decode())
    )

    def strip_prefix_space(text: Column) -> Column:
        has_prefix = startswith(text, lit(b" ")) & model.adds_prefix
        return make_valid_utf8(substr(text, has_prefix.cast("int") + 1).cast("string"))

    return transform(array(joined), strip_prefix_space)[0]


def _dispatch_blocks(
    model: PieceModel, buckets: int, block_bytes: int, batches: Batches
) -> Batches:
    """Emit a document message per slice, and a block's word requests once the block is complete."""
    release_memory()
    block = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    word_index = _new_word_index()
    size_bytes = 0
    for batch in batches:
        for rows in slice_by_bytes(
            batch["text"], max(block_bytes // _SLICES_PER_BLOCK, 1)
        ):
            words, word_counts = model.split(batch["text"][rows].to_pylist())
            encoded_words = words.dictionary_encode()
            block_indices = np.fromiter(
                map(word_index.__getitem__, encoded_words.dictionary.to_pylist()),
                np.int32,
            )
            metadata = (
                batch[rows]
                .drop_columns("text")
                .append_column("n_words", pa.array(word_counts))
            )
            payload = _compress(block_indices[encoded_words.indices])
            yield _messages_to_batch(
                [
                    _build_block_message(
                        block, payload=payload, columns=_serialize(metadata)
                    )
                ]
            )
            size_bytes += batch[rows].nbytes
            if size_bytes >= block_bytes:
                yield _build_requests(block, list(word_index), buckets)
                block = block + 1
                word_index = _new_word_index()
                size_bytes = 0
    if size_bytes:
        yield _build_requests(block, list(word_index), buckets)


def _new_word_index() -> dict[bytes, int]:
    return defaultdict(count().__next__)


def _build_requests(block: int, words: list[bytes], buckets: int) -> pa.RecordBatch:
    """Build a block's per-bucket requests, plus an index of each word's position in the responses."""
    bucket_ids = np.fromiter(map(xxh3_64_intdigest, words), np.uint64) % buckets
    order = np.argsort(bucket_ids, kind="stable")
    messages = [_build_block_message(block, payload=_compress(np.argsort(order)))]
    for start, stop in pairwise(run_bounds(bucket_ids[order])):
        bucket = int(bucket_ids[order[start]])
        payload = b" ".join(map(words.__getitem__, order[start:stop]))
        messages.append(
            {"address": bucket, "block": block, "bucket": bucket, "payload": payload}
        )
    return _messages_to_batch(messages)


def _extract_requested_words(batches: Batches) -> Batches:
    for batch in batches:
        requests = batch.filter(batch["bucket"].is_valid())
        words = pc.split_pattern(requests["payload"].cast(pa.string()), " ")
        addresses = requests["address"].take(words.value_parent_indices())
        requested_words = pa.table({"word": words.flatten(), "address": addresses})
        yield from requested_words.group_by(
            ["word", "address"], use_threads=False
        ).aggregate([]).to_batches()


def _build_responses(
    model: PieceModel, requests: pa.Table, tokenized: pa.Table
) -> pa.Table:
    """Return the token IDs for each request to a bucket, terminating each word with the unknown ID."""
    if requests["address"][0].as_py() < 0:
        return pa.table({})
    word_lists = pc.split_pattern(
        requests["payload"].combine_chunks().cast(pa.string()), " "
    )
    words = word_lists.flatten()
    missing_words = words.filter(pc.invert(pc.is_in(words, tokenized["word"]))).unique()
    fallback_ids = [model.merge(word)[0] for word in missing_words.to_pylist()]
    word_indices = pc.index_in(
        words,
        pa.chunked_array([*tokenized["word"].cast(pa.string()).chunks, missing_words]),
    )
    encodings = pa.chunked_array(
        [*tokenized["ids"].chunks, pa.array(fallback_ids, tokenized["ids"].type)]
    ).take(word_indices)

    lengths = pc.list_value_length(encodings).to_numpy()
    ids = np.insert(
        flatten_lists(encodings).astype(model.id_type),
        np.cumsum(lengths),
        model.unknown_id,
    )
    payloads = (
        ids[start:stop].tobytes()
        for start, stop in pairwise(lengths_to_offsets(lengths + 1)[word_lists.offsets])
    )
    responses = zip(
        requests.select(["block", "bucket"]).to_pylist(), payloads, strict=True
    )
    return pa.table(
        _messages_to_batch(
            [
                _build_block_message(**request, payload=payload)
                for request, payload in responses
            ]
        )
    )


def _assemble_documents(
    id_type: np.dtype, terminator_id: int, messages: pa.Table, responses: pa.Table
) -> Batches:
    """Yield the documents at one block address, replacing each word index with the word's token IDs."""
    if messages["address"][0].as_py() >= 0:
        return
    release_memory()
    for index_message in messages.filter(messages["columns"].is_null()).to_pylist():
        block_responses = responses.filter(
            pc.equal(responses["block"], index_message["block"])
        ).sort_by("bucket")
        ids = np.frombuffer(b"".join(block_responses["payload"].to_pylist()), id_type)
        word_ends = np.flatnonzero(ids == terminator_id)
        positions = _decompress(index_message["payload"])
        if len(word_ends) != len(positions):
            raise RuntimeError("the documents changed while they were being encoded")
        lengths = np.diff(word_ends, prepend=-1)[positions] - 1
        starts = word_ends[positions] - lengths
        for block, payload, columns in zip(
            *messages.select(["block", "payload", "columns"]), strict=True
        ):
            if columns.is_valid and block.as_py() == index_message["block"]:
                word_indices = _decompress(payload.as_py())
                documents = pa.ipc.open_stream(columns.as_py()).read_next_batch()
                offsets = lengths_to_offsets(lengths[word_indices])[
                    lengths_to_offsets(documents["n_words"])
                ]
                token_ids = ids[
                    concat_ranges(starts[word_indices], lengths[word_indices])
                ].astype(np.int32)
                yield documents.drop_columns("n_words").append_column(
                    "ids", to_list_array(offsets, token_ids)
                )


def _build_block_message(block: int, **fields: int | bytes) -> dict:
    return {"address": -1 - block % 2**31, "block": block, **fields}


def _messages_to_batch(messages: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(messages, _ARROW_MESSAGE_SCHEMA)


def _compress(values: np.ndarray) -> bytes:
    """Compress int32 values with zstd, byte-shuffling them first for a better compression ratio."""
    return zstandard.compress(
        values.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress(payload: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(payload), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view(np.int32)
    )


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()
