from hashlib import sha256
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftpay.llm import queries, substring_dedup
from shiftpay.llm.run_length_index import RunLengthIndex
from shiftpay.llm.substring_dedup import remove_repeats
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    records_sorted_by_id,
    column_by_id,
    documents,
    replace_random_words,
    random_text,
)


def removed(spark, texts, *args):
    rows = records_sorted_by_id(remove_repeats(documents(spark, texts), *args))
    return [
        ([tuple(span.values()) for span in row["spans"]], row["kept"]) for row in rows
    ]


def passages(spark, texts, **kwargs):
    rows = records_sorted_by_id(remove_repeats(documents(spark, texts), **kwargs))
    return [[tuple(span.values()) for span in row["passages"]] for row in rows]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=30) | st.just("ab" * 20), min_size=1, max_size=5)
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(texts):
    index = RunLengthIndex([text.encode() for text in texts])
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:n] + suffixes[n + 1 :]
            ),
            default=0,
        )
        for n, suffix in enumerate(suffixes)
    ]
    assert index.matching_statistics().tolist() == expected


def test_duplicate_texts_add_at_most_two_runs_to_index():
    text = random_text(Random(0), 300).encode()
    assert RunLengthIndex([text] * 100).runs <= RunLengthIndex([text]).runs + 2


def test_sample_corpus_deduplication_matches_brute_force(spark, small_dir):
    texts = column_by_id(small_dir, "documents", "text")
    reference_results = plain.remove_repeated_spans(texts.values(), 400)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), reference_results, strict=True
        )
    ]
    repeated_word_counts = [
        sum(stop - start for start, stop in spans)
        for spans in plain.passages(texts.values(), 51)
    ]
    expected = [
        (*row, count) for row, count in zip(expected, repeated_word_counts, strict=True)
    ]
    assert [
        tuple(row.values())
        for row in records_sorted_by_id(queries.substring_dedup(spark, small_dir))
    ] == expected


def test_removal_handles_length_threshold_periodic_texts_and_edge_cases(spark):
    rng = Random(1)
    at_threshold, too_short, intra_doc_repeat = (
        "".join(rng.choices("abcdefgh", k=length)) for length in (400, 399, 450)
    )
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        f"{intra_doc_repeat} and {intra_doc_repeat}",
        *EDGE_CASE_TEXTS,
    ]
    texts += [(random_text(rng, 3) * 400)[:length] for length in range(380, 760, 9)] + [
        "x" * 400,
        "y" * 401,
    ]
    actual = removed(spark, texts)
    assert actual == plain.remove_repeated_spans(texts, 400)
    assert [spans for spans, _ in actual[:5]] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [(0, 450), (455, 905)],
    ]


def test_skewed_shards_are_split_recursively_without_changing_results(
    spark, like_a_cluster, monkeypatch
):
    rng, choices_per_level = Random(2), []
    passage = random_text(rng, 40)
    texts = [
        f"{random_text(rng, 12)} {replace_random_words(rng, passage, n % 2)} {random_text(rng, 12)}"
        for n in range(200)
    ]
    original_repeats = substring_dedup._repeats

    def repeats_spy(corpus, min_length, choices, shard_bytes):
        choices_per_level.append(choices)
        return original_repeats(corpus, min_length, choices, shard_bytes)

    monkeypatch.setattr(substring_dedup, "_repeats", repeats_spy)
    assert removed(spark, texts, 60, 150) == plain.remove_repeated_spans(texts, 60)
    assert choices_per_level == [48, 2, 1]


@pytest.mark.parametrize("length", [1, 9])
def test_low_min_length_on_small_alphabet_matches_brute_force(spark, length):
    rng = Random(length)
    texts = ["".join(rng.choices("abé", k=rng.randrange(60))) for _ in range(40)] + [
        "z"
    ]
    assert removed(spark, texts, length) == plain.remove_repeated_spans(texts, length)


def test_passages_over_50_words_are_counted_even_if_too_short_to_remove(
    spark, tmp_path
):
    at_threshold, too_short = (
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {at_threshold} two",
        at_threshold.replace(" ", "\r\n"),
        f"three {too_short} four",
        too_short,
        "",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = records_sorted_by_id(queries.substring_dedup(spark, str(tmp_path)))
    assert [row["n_repeated_words"] for row in rows] == [51, 51, 0, 0, 0, 0]
    assert [row["n_removed"] for row in rows] == [0] * len(texts)


def test_finds_passages_in_periodic_edited_and_edge_case_texts(spark):
    rng = Random(3)
    shared_passage = random_text(rng, 300)
    intra_doc_repeat = random_text(rng, 60)
    texts = [
        f"{intra_doc_repeat} and {intra_doc_repeat}",
        *(replace_random_words(rng, shared_passage, 4) for _ in range(6)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{random_text(rng, 3)} " * n_repeats for n_repeats in range(15, 45)] + [
        "x " * 51,
        "y " * 52,
    ]
    actual = passages(spark, texts, min_words=51)
    assert actual == plain.passages(texts, 51)
    assert [actual[0], *actual[-2:]] == [[(0, 60), (61, 121)], [], [(0, 52)]]


def test_finds_frequent_short_passage_with_small_shards(spark, like_a_cluster):
    rng = Random(4)
    shared_passage = random_text(rng, 55, "abc")
    texts = [
        f"{random_text(rng, 6)} {replace_random_words(rng, shared_passage, n % 2)} {random_text(rng, 6)}"
        for n in range(200)
    ]
    assert passages(spark, texts, min_words=51, shard_bytes=1000) == plain.passages(
        texts, 51
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=30) | st.just("ab" * 20), min_size=1, max_size=5)
)
def test_hashing_symbols_preserves_matching_statistics(texts):
    hashed = [
        b"".join(sha256(symbol.encode()).digest()[:8] for symbol in text)
        for text in texts
    ]
    expected = RunLengthIndex([text.encode() for text in texts]).matching_statistics()
    assert RunLengthIndex(hashed, 8).matching_statistics().tolist() == expected.tolist()
