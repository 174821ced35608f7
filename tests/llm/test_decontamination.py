import re
from itertools import combinations
from random import Random

import pytest

from shiftpay.llm import queries
from shiftpay.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.samples import records_sorted_by_id, column_by_id, documents, random_text
from tests.support import make_dataframe, to_tuples


def benchmark(spark, texts):
    return make_dataframe(spark, "item_id bigint, text string", enumerate(texts))


def has_fuzzy_overlap(text, item):
    """Check by brute force whether the text and item share a word 13-gram with at most two substitutions."""
    ngrams = (
        [words[n : n + 13] for n in range(len(words) - 12)]
        for words in (text.split(), item.split())
    )
    text_ngrams, item_ngrams = ngrams
    return any(
        sum(map(str.__ne__, left, right)) <= 2
        for left in text_ngrams
        for right in item_ngrams
    )


def test_flags_only_quoted_benchmark_items_in_sample_corpus(spark, medium_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = {
        item_id: normalize(text)
        for item_id, text in to_tuples(
            spark.read.parquet(f"{medium_dir}/benchmark.parquet")
        )
    }
    texts = map(normalize, column_by_id(medium_dir, "documents", "text").values())
    expected = [
        sorted(item_id for item_id, item in items.items() if item in text)
        for text in texts
    ]
    assert any(expected)
    assert [
        row["item_ids"]
        for row in records_sorted_by_id(queries.decontamination(spark, medium_dir))
    ] == expected


def test_matches_two_substitutions_at_any_position_but_not_three(spark):
    item = [f"w{n}" for n in range(13)]
    substitutions = [
        positions for count in (2, 3) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("x" if n in positions else word for n, word in enumerate(item))
        for positions in substitutions
    ]
    docs = documents(spark, [f"before {text} after" for text in texts])
    rows = records_sorted_by_id(
        find_contamination(docs, benchmark(spark, [" ".join(item)]))
    )
    assert [row["n_matched_words"] for row in rows] == [
        11 if len(positions) == 2 else 0 for positions in substitutions
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_random_overlaps_in_small_vocabulary_match_brute_force(spark, broadcast_bytes):
    rng = Random(2)
    samples = [" ".join(rng.choices("abc", k=rng.randint(13, 45))) for _ in range(156)]
    texts, items = samples[:150], samples[150:]
    expected = [
        [n for n, item in enumerate(items) if has_fuzzy_overlap(text, item)]
        for text in texts
    ]
    docs = documents(spark, texts)
    result = find_contamination(
        docs, benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    assert 10 < sum(map(bool, expected)) < 140
    assert [row["item_ids"] for row in records_sorted_by_id(result)] == expected


def test_finds_overlap_across_chunk_boundaries_in_long_text(spark):
    item = [f"w{n}" for n in range(13)]
    passage = " ".join("x" if n in (3, 8) else word for n, word in enumerate(item))
    docs = documents(
        spark, ["filler " * offset + passage for offset in range(2**15 - 14, 2**15 + 2)]
    )
    rows = records_sorted_by_id(
        find_contamination(docs, benchmark(spark, [" ".join(item)]))
    )
    assert {row["n_matched_words"] for row in rows} == {11}


def test_handles_short_duplicate_and_missing_benchmark_items(spark):
    nine_words = "one two three four five six seven eight nine"
    items = benchmark(
        spark, [nine_words, nine_words.upper(), "too short to tell", None, ""]
    )
    clean_texts = [
        nine_words.replace("five", "V"),
        "it is too short to tell",
        None,
        "",
        random_text(Random(0), 50),
    ]
    docs = documents(spark, [f"So: {nine_words.replace(' ', ',\n')}!", *clean_texts])
    assert [
        row["item_ids"] for row in records_sorted_by_id(find_contamination(docs, items))
    ] == [[0, 1]] + [[]] * 5
    assert [
        row["text"] for row in records_sorted_by_id(drop_contaminated(docs, items))
    ] == clean_texts
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 6


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))
