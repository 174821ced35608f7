"""Test the contract shared by all operators against edge-case rows."""

from collections import Counter
from functools import partial
from random import Random

import pytest

from shiftpay.llm import language, queries
from shiftpay.llm.decontamination import find_contamination
from shiftpay.llm.jaccard import link_near_duplicates
from shiftpay.llm.line_dedup import dedup_lines
from shiftpay.llm.pii import find_pii
from shiftpay.llm.sentence_pieces import encode
from shiftpay.llm.substring_dedup import remove_repeats
from shiftpay.llm.token_counts import count_tokens
from shiftpay.llm.toxicity import score_toxicity
from shiftpay.llm.winnowing import fingerprint
from tests.llm.samples import CONFLICTING_COLUMNS, make_edge_case_documents, random_text
from tests.support import make_dataframe, to_records

RESULT_COLUMNS = {
    "jaccard": "component_id",
    "language": "score",
    "decontamination": "item_ids",
    "token_counts": "n_tokens",
    "pii": "spans",
    "substring_dedup": "spans",
    "line_dedup": "n_lines",
    "winnowing": "fingerprint",
    "sentence_pieces": "token_ids",
    "toxicity": "score",
}


@pytest.fixture(scope="module")
def operators(spark, piece_model, span_model, toxicity_model):
    benchmark = make_dataframe(
        spark,
        "item_id bigint, text string, words int",
        [(1, random_text(Random(0), 20), 0)],
    )
    language_model = language.train_classifiers([b"ta ko", b"mi ren"], ["aa", "bb"])
    return {
        "jaccard": link_near_duplicates,
        "language": partial(language.identify_languages, model=language_model),
        "decontamination": partial(find_contamination, benchmark=benchmark),
        "token_counts": partial(
            count_tokens,
            tokenizer_file=queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        ),
        "pii": partial(find_pii, model=span_model),
        "substring_dedup": remove_repeats,
        "line_dedup": dedup_lines,
        "winnowing": lambda docs: docs.withColumn("fingerprint", fingerprint("text")),
        "sentence_pieces": partial(encode, model=piece_model),
        "toxicity": partial(score_toxicity, model=toxicity_model),
    }


@pytest.mark.parametrize("name", RESULT_COLUMNS)
def test_preserves_all_rows_and_passthrough_columns(spark, operators, name):
    docs = make_edge_case_documents(spark).selectExpr(
        "*", f"'stale' AS {RESULT_COLUMNS[name]}"
    )
    result = operators[name](docs)
    rows = to_records(result)
    assert len(set(result.columns)) == len(result.columns)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row["doc_id"] for row in to_records(docs)
    )
    for row in rows:
        assert {row[column] for column in CONFLICTING_COLUMNS} == {
            row["doc_id"] and str(row["doc_id"])
        }
        assert row[RESULT_COLUMNS[name]] != "stale" and (
            row[RESULT_COLUMNS[name]] is not None or row["doc_id"] is None
        )
    first_row, duplicate_row = (row for row in rows if row["doc_id"] == 1)
    assert first_row == duplicate_row


@pytest.mark.parametrize("name", RESULT_COLUMNS)
def test_empty_input_returns_empty_output(spark, operators, name, tmp_path):
    make_edge_case_documents(spark).limit(0).write.parquet(str(tmp_path / "documents"))
    result = operators[name](spark.read.parquet(str(tmp_path / "documents")))
    assert RESULT_COLUMNS[name] in result.columns and not to_records(result)


@pytest.mark.parametrize("name", ["decontamination", "pii", "line_dedup"])
def test_jvm_only_operators_run_without_python_workers(
    spark, operators, name, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert to_records(operators[name](make_edge_case_documents(spark)))
