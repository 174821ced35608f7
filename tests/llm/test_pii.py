"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from hashlib import sha256
from random import Random

import numpy as np
import pytest

from shiftpay.llm import queries
from shiftpay.llm.boosting import fit_boosted_trees, fit_platt_scaling, probability
from shiftpay.llm.pii import find_pii, fit_span_model, redact
from shiftpay.llm.pii_examples import generate_synthetic_examples
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    records_sorted_by_id,
    column_by_id,
    documents,
)
from tests.support import make_dataframe, to_records, to_tuples

REDACTIONS = {
    "𝔘 é ann@example.org, 10.0.0.7": "𝔘 é <EMAIL>, <IP>",
    "write to jo.doe [at] example [dot] org today": "write to <EMAIL> today",
    "ask bob at example dot com": "ask <EMAIL>",
    "seen from 192[.]168[.]10[.]4 and 2001:db8:85a3::7334.": "seen from <IP> and <IP>.",
    "amex 3782 822463 10005 expired": "amex <CARD> expired",
    "Call (415) 555-0132 or 415-555-0199.": "Call <PHONE> or <PHONE>.",
    "phone: 4155550132, order: 4155550132": "phone: <PHONE>, order: 4155550132",
    "+1 (269) 555-0196 4111111111111111 and": "<PHONE> <CARD> and",
}
NON_PII_TEXTS = [
    "on 2024-03-15 at 12:30:45, or 15.03.1999",
    "ISBN 978-3-161-48410-0 costs 1 250 000 EUR",
    "read more at example.com about 3.1415926",
    "tracking 4111111111111112 and version 1.22.333.4444",
]


def to_span_tuples(spans):
    return {(span["kind"], span["start"], span["stop"]) for span in spans}


def test_finds_base_spans_in_sample_corpus_without_flagging_clean_documents(
    spark, medium_dir
):
    texts = column_by_id(medium_dir, "documents", "text")
    rows = records_sorted_by_id(queries.personal_data(spark, medium_dir))
    for row, text in zip(rows, texts.values(), strict=True):
        spans = plain.find_strict_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in queries.KINDS
        )
        assert set(serialized_spans) <= set(row["spans"].split(",")) and bool(
            row["spans"]
        ) == bool(serialized_spans)


def test_base_spans_match_reference_on_random_fragments(spark, span_model):
    rng = Random(4)
    fragments = [*"a@@..-_ +()0é\n𝔘", "b.c", "x@y.z", "255", "256", "007", "1.2.3"]
    fragments += ["+49 30", "4111111111111111"]
    texts = [
        "".join(rng.choices(fragments, k=40)) for _ in range(1_500)
    ] + EDGE_CASE_TEXTS
    rows = records_sorted_by_id(find_pii(documents(spark, texts), span_model))
    base_spans = [
        to_span_tuples(span for span in row["spans"] if span["base"]) for row in rows
    ]
    assert base_spans == [set(plain.find_strict_pii_spans(text)) for text in texts]
    assert {kind for spans in base_spans for kind, *_ in spans} == set(queries.KINDS)
    for spans in (row["spans"] for row in rows):
        for model_span in (span for span in spans if not span["base"]):
            assert (
                sum(
                    span["start"] < model_span["stop"]
                    and model_span["start"] < span["stop"]
                    for span in spans
                )
                == 1
            )


def test_model_detects_alternate_formats_and_ignores_non_pii(spark, span_model):
    result = find_pii(documents(spark, [*REDACTIONS, *NON_PII_TEXTS, None]), span_model)
    rows = records_sorted_by_id(result.withColumn("text", redact("text", "spans")))
    assert [row["text"] for row in rows] == [*REDACTIONS.values(), *NON_PII_TEXTS, None]


def test_precision_and_recall_on_held_out_examples(spark, span_model):
    held_out = (
        generate_synthetic_examples(spark, 15_000)
        .filter("doc_id >= 12000")
        .withColumnRenamed("spans", "truth")
    )
    rows = to_records(find_pii(held_out, span_model))
    recall_hits = [
        span in to_span_tuples(row["spans"])
        for row in rows
        for span in to_span_tuples(row["truth"])
    ]
    # Exclude base spans from the model's precision: they are rule-based and reported even for false positives.
    precision_hits = [
        span in to_span_tuples(row["truth"])
        for row in rows
        for span in to_span_tuples(span for span in row["spans"] if not span["base"])
    ]
    assert np.mean(recall_hits) >= 0.97 and np.mean(precision_hits) >= 0.97


def test_long_repetitive_texts_do_not_overflow_or_hang(spark, span_model):
    texts = [
        "1" * 300_000,
        "1 " * 50_000,
        "a" * 300_000 + "@",
        "x@" + "a." * 100_000 + "b",
    ]
    rows = records_sorted_by_id(find_pii(documents(spark, texts), span_model))
    assert [to_span_tuples(row["spans"]) for row in rows] == [
        set(),
        set(),
        set(),
        {("email", 0, 200_003)},
    ]


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(0, 6, (500, 3)).astype(float)
    labels = (features[:, 0] > 2) != (features[:, 2] > 1)
    model = fit_boosted_trees(features, labels, trees=15, depth=3)
    features_df = make_dataframe(
        spark, "features array<double>", ((row,) for row in features.tolist())
    )
    margins = model.margins(features)
    assert np.array_equal(margins > 0, labels)
    assert np.ravel(
        to_tuples(features_df.selectExpr(model.sql("features")))
    ) == pytest.approx(margins)


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < probability(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.05)


def test_training_without_candidates_raises(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 0))
