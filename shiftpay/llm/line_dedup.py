"""Corpus-wide deduplication of repeated line sequences using content-defined chunking.

A rolling hash is computed over the hashes of each pair of adjacent lines, and the text is split
at its local minima. A boundary thus depends on only two lines on either side and is stable when
lines are added or removed further away. Chunks have at least two lines, and three on average.

Chunks whose hash occurs once are known to be unique. The rest are grouped by content, so a hash
collision never removes anything. Both steps use partial aggregation and every join is keyed by
document, so even a chunk that appears in a third of all documents causes no task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.llm.documents import with_doc_key, get_internal_name, with_results
from shiftpay.toolkit.frames import extend, extend_once, summarize

_CHUNK_INDICES = "sequence(0, size(chunks) - 1)"
_IS_REMOVABLE = r"contains(chunk, '\n') AND chunk RLIKE '\\S'"
_CHUNK_HASH = "xxhash64(chunk)"


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Keep only the first occurrence of each duplicate chunk, ordered by ``doc_id`` and then position.

    Replaces ``text`` with the deduplicated text and adds ``n_lines``, ``n_lines_removed`` and
    ``n_chunks_removed``. Lines end at a line feed. Single-line texts and whitespace-only chunks
    are always kept; null and empty texts are unchanged and have zero lines. Null IDs sort first,
    and ties in ID are broken by text hash. Rows with the same ID and text count as one document and
    are not deduplicated against each other. Extra columns and empty tables follow the package conventions.
    """
    return with_results(
        docs,
        _mark_duplicate_chunks(with_doc_key(docs)),
        text="remainder",
        n_lines="cast(if(text != '', size(lines), 0) AS bigint)",
        n_lines_removed="aggregate(removed, 0L, (total, n) -> total + cuts[n + 1] - cuts[n])",
        n_chunks_removed="cast(size(removed) AS bigint)",
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate as in ``dedup_lines``, keeping the input columns and dropping rows reduced to whitespace.

    If ``n_chars`` is present, it is recomputed for the texts that change.
    """
    marked_docs = extend_once(
        _mark_duplicate_chunks(with_doc_key(docs)),
        shortened="if(size(removed) > 0, remainder, null)",
    )
    result_exprs = {"text": "coalesce(shortened, text)"}
    if "n_chars" in docs.columns:
        length = f"cast(length(shortened) AS {dict(docs.dtypes)['n_chars']})"
        result_exprs["n_chars"] = (
            f"coalesce({length}, {get_internal_name(docs, 'n_chars')})"
        )
    return with_results(
        docs,
        marked_docs.filter(r"shortened IS NULL OR shortened RLIKE '\\S'"),
        **result_exprs,
    )


def _mark_duplicate_chunks(rows: DataFrame) -> DataFrame:
    """Add the chunks, the indices of the ``removed`` ones, and the deduplicated text as ``remainder``."""
    docs_with_unique = rows.join(_find_unique_chunks(rows), "doc", "left")
    marked_docs = with_chunks(
        docs_with_unique.join(_find_first_occurrences(docs_with_unique), "doc", "left")
    )
    exempt_indices = f"transform(chunks, (chunk, n) -> if({_IS_REMOVABLE}, -1, n))"
    retained_indices = f"concat(coalesce(unique, array()), coalesce(firsts, array()), {exempt_indices})"
    retained_chunks = (
        f"transform(array_except({_CHUNK_INDICES}, removed), n -> chunks[n])"
    )
    marked_docs = extend(
        marked_docs, removed=f"array_except({_CHUNK_INDICES}, {retained_indices})"
    )
    return extend(
        marked_docs,
        remainder=rf"if(size(removed) = 0, text, array_join({retained_chunks}, '\n'))",
    )


def with_chunks(rows: DataFrame) -> DataFrame:
    """Add the ``lines`` of ``text``, the boundary line indices (``cuts``) and the ``chunks`` between them."""
    is_local_minimum = "rolled[n] < rolled[n - 1] AND rolled[n] <= rolled[n + 1]"
    inner_boundaries = f"filter(sequence(0, size(lines)), n -> n BETWEEN 2 AND size(lines) - 2 AND {is_local_minimum})"
    column_exprs = {
        "lines": r"split(coalesce(text, ''), '\n')",
        "hashes": "transform(lines, line -> xxhash64(line))",
        "rolled": "transform(hashes, (entering, n) -> shiftleft(get(hashes, n - 1), 1) ^ entering)",
        "cuts": f"concat(array(0), {inner_boundaries}, array(size(lines)))",
        "chunks": r"""transform(sequence(0, size(cuts) - 2),
            n -> array_join(slice(lines, cuts[n] + 1, cuts[n + 1] - cuts[n]), '\n'))""",
    }
    for name, sql in column_exprs.items():
        rows = extend(rows, **{name: sql})
    return rows


def _find_unique_chunks(rows: DataFrame) -> DataFrame:
    """Return, per document, the indices of the chunks whose hash occurs only once in the corpus."""
    chunks = with_chunks(rows).selectExpr(
        "doc.*", "posexplode_outer(chunks) AS (n, chunk)"
    )
    location_aggs = {name: f"max({name})" for name in ("doc_id", "text_hash", "n")}
    hash_counts = summarize(
        extend(chunks, digest=_CHUNK_HASH), ["digest"], seen="count(*)", **location_aggs
    )
    unique_chunks = hash_counts.filter("seen = 1").selectExpr(
        "struct(doc_id, text_hash) AS doc", "n"
    )
    return summarize(unique_chunks, ["doc"], unique="collect_list(n)")


def _find_first_occurrences(docs_with_unique: DataFrame) -> DataFrame:
    """Return, per document, the indices of the non-unique chunks that are the first with their content."""
    candidate_indices = f"array_except({_CHUNK_INDICES}, coalesce(unique, array()))"
    chunks = with_chunks(docs_with_unique).selectExpr(
        "doc",
        f"inline(transform({candidate_indices}, n -> named_struct('n', n, 'chunk', chunks[n])))",
    )
    first_occurrences = summarize(
        chunks.filter(_IS_REMOVABLE), ["chunk"], place="min(struct(doc, n))"
    )
    return summarize(
        first_occurrences.select("place.*"), ["doc"], firsts="collect_list(n)"
    )
