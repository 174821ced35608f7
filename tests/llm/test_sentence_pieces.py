from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shiftpay.llm import queries
from shiftpay.llm.lattice import tokenize_words
from shiftpay.llm.piece_model import SPACE
from shiftpay.llm.sentence_pieces import decode, encode
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    records_sorted_by_id,
    column_by_id,
    documents,
)
from tests.support import make_dataframe, to_tuples
from tests.support import settings as session_settings

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
)


def test_sample_corpus_matches_reference_tokenizer_and_round_trips(spark, small_dir):
    rows = records_sorted_by_id(queries.sentence_pieces(spark, small_dir))
    texts = column_by_id(small_dir, "documents", "text")
    assert [row["token_ids"] for row in rows] == REFERENCE_TOKENIZER.encode(
        list(texts.values())
    )
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_edge_case_texts_round_trip_with_small_blocks(spark, piece_model, reuse):
    texts = [*EDGE_CASE_TEXTS * 3, "word" * 5_000]
    with session_settings(spark, {"spark.sql.exchange.reuse": reuse}):
        encoded = encode(documents(spark, texts), piece_model, block_bytes=64)
        rows = records_sorted_by_id(
            encoded.withColumn("text", decode("token_ids", piece_model))
        )
    assert [row["token_ids"] for row in rows] == [
        REFERENCE_TOKENIZER.encode(text or "") for text in texts
    ]
    assert [row["text"] for row in rows] == [text or "" for text in texts]


def test_best_lattice_path_matches_greedy_encoding(spark, piece_model):
    rng = Random(0)
    pieces = [piece for piece, *_ in piece_model.pieces()]
    words = {
        "".join(rng.choices(pieces[:3_000], k=rng.randint(1, 5))) for _ in range(4_000)
    }
    words |= {
        (pattern * 70)[:length]
        for pattern in (SPACE, "a", "=", "-", "in", "er")
        for length in range(1, 70)
    }
    tokenized = tokenize_words(
        make_dataframe(spark, "word string", ((word,) for word in words)), piece_model
    )
    assert dict(to_tuples(tokenized)) == {
        word: piece_model.merge(word)[0] for word in words
    }


@settings(max_examples=300, deadline=None, database=None)
@given(st.text() | st.text("the in  a=\n"))
def test_per_word_encoding_matches_reference_full_text_encoding(piece_model, text):
    words, counts = piece_model.split([text.encode()])
    token_ids = [
        token_id
        for word in words.to_pylist()
        for token_id in piece_model.merge(word.decode())[0]
    ]
    assert token_ids == REFERENCE_TOKENIZER.encode(text) and counts.tolist() == [
        len(words)
    ]


def test_decode_handles_control_tokens_and_invalid_ids(spark, piece_model):
    hello_ids = REFERENCE_TOKENIZER.encode("hello")
    lead_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xE2>")
    sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, lead_byte_id],
        *([*hello_ids, unknown_id] for unknown_id in (0, -1, 10**6, None)),
    ]
    decoded = make_dataframe(
        spark, "ids array<int>", ((ids,) for ids in sequences)
    ).select(decode("ids", piece_model))
    expected = [
        "",
        "",
        "hello",
        "hello\N{REPLACEMENT CHARACTER}",
        *[REFERENCE_TOKENIZER.decode([*hello_ids, 0])] * 4,
    ]
    assert [text for (text,) in to_tuples(decoded)] == expected


def test_preserves_columns_of_any_type_for_null_and_empty_texts(spark, piece_model):
    extra_columns = [
        "TIMESTAMP '2024-03-10 02:30'",
        "map('a', array(1.5))",
        "struct(DATE '1900-01-01', X'FF')",
    ]
    docs = documents(spark, [None, ""]).selectExpr("*", *extra_columns)
    assert sorted(to_tuples(encode(docs, piece_model))) == [
        (*row, []) for row in to_tuples(docs.drop("text"))
    ]


def test_documents_are_shuffled_only_once(spark, piece_model):
    encoded = encode(documents(spark, ["one text", "another"]), piece_model)
    encoded.collect()
    assert (
        encoded._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )
