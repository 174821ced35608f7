import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shiftpay.llm import queries
from shiftpay.llm.token_counts import TokenCounter, count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    records_sorted_by_id,
    column_by_id,
    documents,
)

TOKENIZER_FILE = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def library_count(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(Path(TOKENIZER_FILE).read_text(encoding="utf-8"))


def test_sample_corpus_counts_match_reference_tokenizer(spark, medium_dir):
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text in column_by_id(medium_dir, "documents", "text").items()
        for count in [library_count(text)]
    ]
    assert [
        tuple(row.values())
        for row in records_sorted_by_id(queries.token_counts(spark, medium_dir))
    ] == expected


def test_edge_case_counts_match_reference_tokenizer(spark):
    rows = records_sorted_by_id(
        count_tokens(documents(spark, EDGE_CASE_TEXTS), TOKENIZER_FILE)
    )
    assert [row["n_tokens"] for row in rows] == list(
        map(library_count, EDGE_CASE_TEXTS)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=6)
        | st.sampled_from([" ", "\n", "'s", " the", "<|endoftext|>", "12"])
    )
)
def test_arbitrary_text_count_matches_reference_tokenizer(counter, parts):
    assert counter.count("".join(parts)) == library_count("".join(parts))


def test_whole_tokens_exclude_vocab_entries_unreachable_by_merges():
    tokenizer_config = json.loads(REFERENCE_TOKENIZER.to_str()) | {"added_tokens": []}
    tokenizer_config["model"] |= {
        "vocab": {
            token: token_id
            for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
        },
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    counter = TokenCounter(json.dumps(tokenizer_config))
    assert counter.whole_tokens == {"a", "b", "c", "bc", "ab"}
    assert counter.count("abc") == 2


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []), queries.resolve_tokenizer_path("word_bpe_49k.json")
        )
