from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from shiftpay.llm import queries
from shiftpay.llm.piece_model import PieceModel
from shiftpay.llm.pii import SpanModel, fit_span_model
from shiftpay.llm.pii_examples import generate_synthetic_examples
from shiftpay.llm.toxicity import ToxicityModel, train
from tests.llm.samples import make_toxicity_examples


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="session")
def span_model(spark: SparkSession) -> SpanModel:
    return fit_span_model(generate_synthetic_examples(spark))


@pytest.fixture(scope="session")
def toxicity_model() -> ToxicityModel:
    texts, labels = make_toxicity_examples(600, seed=1)
    return train([text.encode() for text in texts], labels)
