"""Tests of the edit-distance join against a brute-force reference, using synthetic names."""

import random
from functools import cache

import pytest

from shiftpay.operators import similarity
from tests.support import make_dataframe, to_tuples

LETTERS = "abé😀"


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@cache
def names_and_pairs() -> tuple[set, set, set]:
    rng = random.Random(2)

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos] + rng.choice(["", *LETTERS]) + name[pos + rng.randrange(2) :]
            )
        return name

    known_names = {
        "".join(rng.choices(LETTERS, k=size))
        for size in [*range(15), 23, 40]
        for _ in range(8)
    }
    query_names = {add_typos(name) for name in sorted(known_names) for _ in range(3)}
    candidate_pairs = (
        (a, b) for a in query_names for b in known_names if abs(len(a) - len(b)) <= 2
    )
    return (
        query_names,
        known_names,
        {(a, b, d) for a, b in candidate_pairs if (d := distance(a, b)) <= 2},
    )


def names(spark, values):
    return make_dataframe(spark, "name string", [(value,) for value in values])


@pytest.mark.parametrize("crowd", [64, 1, 0])
def test_finds_all_similar_pairs_at_any_signature_refinement_depth(spark, crowd):
    query_names, known_names, expected = names_and_pairs()
    actual = to_tuples(
        similarity.find_similar_names(
            names(spark, query_names), names(spark, known_names), crowd
        )
    )
    assert sorted(actual) == sorted(expected)


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    known_names = {
        "temporary worker " * 4 + f"{rng.getrandbits(40):010x}" for _ in range(400)
    }
    pair_counts = []
    original_compare = similarity._compare

    def compare_spy(probes_df, entries_df):
        pairs_df = probes_df.selectExpr("name AS wanted", "signature").join(
            entries_df, "signature"
        )
        pair_counts.append(pairs_df.select("wanted", "name").distinct().count())
        return original_compare(probes_df, entries_df)

    monkeypatch.setattr(similarity, "_compare", compare_spy)
    query_names = sorted(known_names)[:50]
    max_block_size = 64
    assert (
        similarity.find_similar_names(
            names(spark, query_names), names(spark, known_names), max_block_size
        ).count()
        == 50
    )
    assert sum(pair_counts) <= len(query_names) * max_block_size
