from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftpay.llm import hashing
from shiftpay.llm.hashing import code_points, rolling_hashes
from shiftpay.llm.winnowing import (
    KGRAM_SIZE,
    WINDOW,
    format_fingerprint,
    fingerprint,
    jaccard_similarity,
    match_positions,
    winnow,
)
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    records_sorted_by_id,
    documents,
    random_text,
)
from tests.support import make_dataframe, to_records


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("ab𝔘", min_size=12, max_size=80), st.integers(1, 4), st.integers(1, 9))
def test_selects_rightmost_minimum_hash_per_window(text, kgram_size, window_size):
    kgrams = (
        code_points(text[start : start + kgram_size])
        for start in range(len(text) - kgram_size + 1)
    )
    hashes = [int(rolling_hashes(symbols, kgram_size)[0]) for symbols in kgrams]
    selected_hashes, positions = winnow(text, kgram_size, window_size)
    assert positions.tolist() == plain.winnow_positions(hashes, window_size)
    assert selected_hashes.view(np.uint64).tolist() == [
        hashes[position] for position in positions
    ]


@pytest.mark.parametrize("block", [3, 100])
def test_block_size_does_not_affect_fingerprint(monkeypatch, block):
    text = random_text(Random(0), 500)
    expected = winnow(text)
    monkeypatch.setattr(hashing, "BLOCK_SYMBOLS", block)
    assert np.array_equal(winnow(text), expected)


def test_matches_passages_at_guarantee_threshold_but_not_below_kgram_size(spark):
    rng = Random(1)

    def make_pair(length):
        passage = "".join(rng.choices("0123456789", k=length))
        return (
            f"{random_text(rng, 30)}<{passage}>{random_text(rng, 9)}",
            f"{'Z' * rng.randrange(99)}[{passage}]",
        )

    pairs = [make_pair(KGRAM_SIZE + WINDOW - 1) for _ in range(200)] + [
        make_pair(KGRAM_SIZE - 1) for _ in range(200)
    ]
    texts = make_dataframe(spark, "one string, other string", pairs)
    fingerprints = texts.select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    matches = [
        row["found"]
        for row in to_records(
            fingerprints.select(
                match_positions(fingerprints.one, fingerprints.other).alias("found")
            )
        )
    ]
    assert list(map(bool, matches)) == [True] * 200 + [False] * 200
    for (left, right), pair_matches in zip(pairs, matches, strict=True):
        assert all(
            left[match["position"] :][:KGRAM_SIZE]
            == right[match["other_position"] :][:KGRAM_SIZE]
            for match in pair_matches
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (random_text(Random(seed), 800) for seed in range(3))
    pairs = [(first, first), (first + second, first + third), (first, second)]
    pairs += [(None, ""), ("", "a"), ("a", "a")]
    texts = make_dataframe(spark, "one string, other string", pairs)
    rows = to_records(
        texts.select(
            jaccard_similarity(fingerprint("one"), fingerprint("other")).alias("near")
        )
    )
    assert [row["near"] for row in rows] == pytest.approx(
        [1, 1 / 3, 0, 1, 0, 1], abs=0.04
    )


def test_edge_case_fingerprints_are_deterministic_and_distinct(spark):
    docs = documents(spark, EDGE_CASE_TEXTS * 2)
    fingerprints = [
        row["marks"]
        for row in records_sorted_by_id(
            docs.withColumn("marks", format_fingerprint(fingerprint("text")))
        )
    ]
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert (
        fingerprints[:2] == ["", ""]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1
    )
