import zlib
from random import Random

import numpy as np
import pytest

from shiftpay.llm import queries
from shiftpay.llm.recurrent import ForwardPass, initialize_weights
from shiftpay.llm.toxicity import (
    STRIDE,
    WINDOW,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    records_sorted_by_id,
    column_by_id,
    documents,
    make_toxicity_examples,
    words,
)
from tests.support import make_dataframe


def small_network():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in initialize_weights(3, 2, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    return weights, rng.normal(size=(6, 4, 3)), np.arange(6)[:, None] < [6, 3, 1, 5]


def test_gradients_match_finite_differences():
    weights, inputs, mask = small_network()
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, trace=True
    ).gradients(np.ones(4))
    for values, grad in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = ForwardPass(weights, inputs, mask).logits.sum()
            values[index] += 1e-7
            after = ForwardPass(weights, inputs, mask).logits.sum()
            values[index] -= 1e-7
            assert (after - before) / 1e-7 == pytest.approx(grad[index], abs=1e-4)


def test_padding_does_not_affect_logits():
    weights, inputs, mask = small_network()
    unpadded_logits = ForwardPass(weights, inputs[:3, 1:2], mask[:3, 1:2]).logits
    assert unpadded_logits[0] == pytest.approx(
        ForwardPass(weights, inputs, mask).logits[1]
    )


def test_classifies_unseen_texts_accurately(toxicity_model):
    texts, labels = make_toxicity_examples(400, seed=2)
    assert (
        np.mean(
            (toxicity_model.score([text.encode() for text in texts]) >= 0.7) == labels
        )
        > 0.98
    )


def test_detects_unseen_inflection_at_any_position_in_long_text(toxicity_model):
    clean_words = words(Random(3), 5_000)
    positions = [0, STRIDE - 1, WINDOW - 1, 2_500, len(clean_words)]
    texts = [
        clean_words,
        *(
            [*clean_words[:pos], "gruxing", "SNARGS!", *clean_words[pos:]]
            for pos in positions
        ),
    ]
    clean_score, *toxic_scores = toxicity_model.score(
        [" ".join(text).encode() for text in texts]
    )
    assert clean_score < 0.3 and min(toxic_scores) > 0.7


def test_predicts_held_out_labels_of_sample_corpus(spark, medium_dir):
    labels = column_by_id(medium_dir, "labels", "toxic")
    rows = records_sorted_by_id(queries.toxicity(spark, medium_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in eval_rows]) > 0.92
    )


def test_edge_case_texts_are_not_flagged_as_toxic(spark, toxicity_model):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "ta gruxta snargmi"])
    assert [
        row["score"]
        for row in records_sorted_by_id(score_toxicity(docs, toxicity_model))[:4]
    ] == [0] * 4
    assert [
        row["text"] for row in records_sorted_by_id(drop_toxic(docs, toxicity_model))
    ] == EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, None)], [(0, 0), (2, 1), (None, 1)]]
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, ["one text", "another", "?!"])
    model = fit_toxicity_model(
        docs, make_dataframe(spark, "doc_id bigint, toxic int", labels)
    )
    assert [
        row["score"] for row in records_sorted_by_id(score_toxicity(docs, model))
    ] == [0, 0, 0]
