from random import Random

import pytest

from shiftpay.llm import line_dedup, queries
from shiftpay.llm.documents import load_table
from shiftpay.llm.line_dedup import dedup_lines, drop_repeated_lines, with_chunks
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    records_sorted_by_id,
    documents,
    random_text,
)
from tests.support import make_dataframe, to_tuples


def lines(rng, count):
    return "\n".join(random_text(rng, 6) for _ in range(count))


def collect_chunks(docs):
    return [row["chunks"] for row in records_sorted_by_id(with_chunks(docs))]


def keep_first_occurrences(docs):
    """Deduplicate chunks sequentially and return the remaining texts. Single-line and blank chunks are always kept."""
    seen, texts = set(), []
    for chunks in collect_chunks(docs):
        retained_chunks = []
        for chunk in chunks:
            if chunk not in seen or "\n" not in chunk or chunk.isspace():
                retained_chunks.append(chunk)
            seen.add(chunk)
        texts.append("\n".join(retained_chunks))
    return texts


def test_keeps_first_occurrences_in_sample_corpus(spark, medium_dir):
    rows = records_sorted_by_id(queries.line_dedup(spark, medium_dir))
    assert [row["text"] for row in rows] == keep_first_occurrences(
        load_table(spark, medium_dir, "documents")
    )
    assert all(
        row["n_lines"] - row["n_lines_removed"] == len(row["text"].splitlines())
        for row in rows
    )
    assert any(0 < row["n_lines_removed"] < row["n_lines"] for row in rows)


def test_chunks_are_multiline_and_reconstruct_text(spark):
    texts = [lines(Random(count), count) for count in range(2, 60)]
    for text, chunks in zip(
        texts, collect_chunks(documents(spark, texts)), strict=True
    ):
        assert "\n".join(chunks) == text and all("\n" in chunk for chunk in chunks)


def test_removes_duplicate_block_at_any_line_offset(spark):
    rng = Random(0)
    block = lines(rng, 40)
    texts = [
        f"{lines(rng, offset)}\n{block}\n{lines(rng, 3)}" for offset in range(1, 12)
    ]
    first_row, *other_rows = records_sorted_by_id(dedup_lines(documents(spark, texts)))
    assert first_row["text"] == texts[0]
    for row, text in zip(other_rows, texts[1:], strict=True):
        assert row["n_lines_removed"] >= 30
        assert set(text.split("\n")) - set(row["text"].split("\n")) <= set(
            block.split("\n")
        )


@pytest.mark.parametrize("chunk_hash", ["xxhash64(chunk)", "length(chunk) % 3"])
def test_hash_collisions_do_not_affect_deduplication(
    spark, like_a_cluster, monkeypatch, chunk_hash
):
    monkeypatch.setattr(line_dedup, "_CHUNK_HASH", chunk_hash)
    rng = Random(1)
    docs = documents(
        spark,
        ["\n".join(rng.choices(["a", "b", "c", "d", ""], k=30)) for _ in range(60)],
    )
    assert [
        row["text"] for row in records_sorted_by_id(dedup_lines(docs))
    ] == keep_first_occurrences(docs)


def test_preserves_single_line_and_blank_texts(spark):
    rows = records_sorted_by_id(dedup_lines(documents(spark, EDGE_CASE_TEXTS * 2)))
    assert [row["text"] for row in rows] == EDGE_CASE_TEXTS * 2
    assert [row["n_lines"] for row in rows[:3]] == [0, 0, 1]


def test_drops_fully_duplicated_documents_and_updates_n_chars(spark):
    text = lines(Random(2), 20)
    longer_text = lines(Random(2), 30)
    rows = [
        (1, text, None),
        (2, text, len(text)),
        (3, longer_text, len(longer_text)),
        (4, "", 0),
        (5, None, None),
    ]
    deduplicated = drop_repeated_lines(
        make_dataframe(spark, "doc_id bigint, text string, n_chars bigint", rows)
    )
    first_row, (doc_id, remaining_text, n_chars), *other_rows = sorted(
        to_tuples(deduplicated)
    )
    assert [first_row, *other_rows] == [rows[0], *rows[3:]]
    assert (
        doc_id == 3
        and longer_text.endswith(remaining_text)
        and n_chars == len(remaining_text) < len(longer_text)
    )
