from random import Random

import pyarrow as pa
import pytest

from shiftpay.llm import queries
from shiftpay.llm.jaccard import drop_near_duplicates, link_near_duplicates
from shiftpay.llm.shingles import count_private_tokens, set_id, shingle_set
from shiftpay.llm.token_groups import TokenSetGroup, TokenSets
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    replace_random_words,
    random_text,
)
from tests.support import make_dataframe, to_tuples


def found(result):
    rows = to_tuples(result.select("doc_id", "n_shingles", "component_id", "n_links"))
    return {doc_id: tuple(values) for doc_id, *values in rows}


def make_near_duplicate_texts():
    """Generate a large near-duplicate cluster, a chain of successive edits, templated pages and edge cases."""
    rng = Random(3)
    base = random_text(rng, 120)
    template = random_text(rng, 90)
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    pages = [f"{template} {random_text(rng, rng.randint(1, 60))}" for _ in range(60)]
    cluster = [replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(150)]
    short_texts = [
        "One two",
        "one\tTWO",
        "two one",
        "É a",
        "é a",
        "a b c d e",
        "a b c d",
    ]
    return [
        *cluster,
        *edit_chain,
        *pages,
        *(replace_random_words(rng, page, 1) for page in pages),
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]


def make_set_records(*token_sets):
    return pa.scalar(
        [
            {"set_id": n, "copies": 1, "tokens": list(tokens)}
            for n, tokens in enumerate(token_sets)
        ]
    )


def make_group(*token_sets):
    return TokenSetGroup(
        make_set_records(*token_sets), pa.scalar(sorted(set().union(*token_sets))), 80
    )


def test_sample_corpus_links_match_brute_force(spark, medium_dir):
    expected = plain.near_duplicates(column_by_id(medium_dir, "documents", "text"))
    assert found(queries.near_duplicates(spark, medium_dir)) == expected


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_finds_all_links_when_near_duplicates_span_many_groups(
    spark, like_a_cluster, width, percent
):
    texts = make_near_duplicate_texts()
    linked = link_near_duplicates(
        documents(spark, texts), width, percent, group_tokens=8_000
    )
    assert found(linked) == plain.near_duplicates(
        dict(enumerate(texts)), width, percent
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    linked = link_near_duplicates(documents(spark, texts))
    assert found(linked) == {
        0: (100, 0, 1),
        1: (80, 0, 1),
        2: (100, 2, 0),
        3: (79, 3, 0),
    }


def test_keeps_one_row_per_connected_component(spark):
    text = random_text(Random(0), 200)
    rows = [
        (7, text),
        (5, f"{text} more"),
        (5, f"{text} more"),
        (None, text),
        (9, "alone"),
        (1, ""),
        (2, ""),
    ]
    deduplicated = drop_near_duplicates(
        make_dataframe(spark, "doc_id bigint, text string", rows)
    )
    assert sorted(to_tuples(deduplicated)) == [
        (1, ""),
        (2, ""),
        (5, f"{text} more"),
        (9, "alone"),
    ]


def test_private_token_counts_ignore_duplicate_sets(spark):
    counts = count_private_tokens(
        documents(spark, ["a b c", "A b c", "c d"] * 5), 1, 1.0, 40
    )
    set_ids = [set_id(shingle_set(text, 1)) for text in (b"a b c", b"c d")]
    assert dict(to_tuples(counts)) == dict(zip(set_ids, [2, 1], strict=True))


def test_group_prunes_candidates_using_its_token_union():
    probe_sets = TokenSets(make_set_records(range(13, 23), range(5, 15), range(11, 20)))
    ((candidate_indices, link_matrix),) = make_group(range(10), range(10, 20)).links(
        probe_sets
    )
    assert candidate_indices.tolist() == [1, 2] and link_matrix.tolist() == [
        [False, False],
        [False, True],
    ]


def test_fully_connected_group_returns_one_row_per_set():
    set_ids, representatives, link_counts = make_group(
        *([*range(50), 100 + n] for n in range(2_100))
    ).search(None)
    assert (
        set_ids.tolist() == list(range(2_100))
        and set(representatives) == {0}
        and set(link_counts) == {2_099}
    )
