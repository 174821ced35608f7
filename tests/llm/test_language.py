import zlib
from random import Random

import numpy as np
import pytest

from shiftpay.llm import queries
from shiftpay.llm.examples import sample_examples
from shiftpay.llm.language import (
    LanguageModel,
    generate_codewords,
    fit_language_model,
    identify_languages,
    train_classifiers,
)
from tests.llm.samples import records_sorted_by_id, column_by_id, documents, random_text
from tests.support import make_dataframe, to_tuples


def make_synthetic_languages(count):
    rng = Random(count)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return {f"l{n:02}": rng.sample(syllables, 10) for n in range(count)}


def train_model(languages):
    rng, labels = Random(0), list(languages) * 40
    return train_classifiers(
        [random_text(rng, 40, languages[label]).encode() for label in labels], labels
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    true_labels = column_by_id(medium_dir, "documents", "lang")
    rows = records_sorted_by_id(queries.language_id(spark, medium_dir))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_random_codewords_classify_short_texts_in_many_languages():
    languages = make_synthetic_languages(12)
    rng = Random(1)
    labels = list(languages) * 20
    predictions = train_model(languages).predict(
        [random_text(rng, 6, languages[label]).encode() for label in labels]
    )
    assert (
        np.mean(
            [
                predicted == label
                for (predicted, *_), label in zip(predictions, labels, strict=True)
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("classes", [4, 6, 20])
def test_decoding_corrects_single_classifier_error(classes):
    codewords = generate_codewords(classes)
    model = LanguageModel(
        (), codewords, np.empty(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    for error_mask in np.eye(codewords.shape[1]):
        assert model.decode(4 * codewords * (1 - 2 * error_mask)).argmax(
            axis=1
        ).tolist() == list(range(classes))


def test_decoding_weights_bits_by_reliability():
    codewords = np.float32([[1, 1], [-1, -1]])
    margins = np.float32([[3, -3]])
    for reliability, expected_class in (([0.9, 0.1], 0), ([0.1, 0.9], 1)):
        model = LanguageModel((), codewords, np.empty(0), np.array([reliability] * 2))
        assert model.decode(margins).argmax() == expected_class


def test_texts_without_letters_are_undetermined_and_unseen_languages_ambiguous(spark):
    languages = make_synthetic_languages(3)
    texts = [
        None,
        "",
        "12 345 ²!",
        "日本語のテキスト",
        random_text(Random(5), 30, languages["l01"]),
    ]
    rows = records_sorted_by_id(
        identify_languages(documents(spark, texts), train_model(languages))
    )
    assert [(row["lang_pred"], row["score"]) for row in rows[:3]] == [("und", 0)] * 3
    assert [row["ambiguous"] for row in rows] == [True, True, True, True, False]
    assert rows[3]["lang_pred"] in languages and rows[4]["lang_pred"] == "l01"


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("fi", ("fi", 1))])
def test_training_handles_zero_or_one_language(spark, lang, expected):
    docs = make_dataframe(
        spark,
        "doc_id bigint, text string, lang string",
        [(1, "talo", lang), (2, None, "sv")],
    )
    predictions = identify_languages(
        docs.filter("doc_id = 1"), fit_language_model(docs)
    )
    assert to_tuples(predictions.select("lang_pred", "score")) == [expected]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = documents(spark, [f"text {n:05}" for n in range(3_000)])
    labels = docs.selectExpr(
        "doc_id", "if(doc_id % 100 = 0, 'rare', 'common') AS label"
    )
    texts, sampled_labels = sample_examples(
        docs, labels, max_examples=100, max_bytes=10_000
    )
    assert len(texts) <= 100 and sampled_labels.count("rare") == 30
    assert sample_examples(docs.union(docs).repartition(5), labels, 100, 10_000) == (
        texts,
        sampled_labels,
    )
    assert len(sample_examples(docs, labels, 100, max_bytes=205)[0]) == 20
