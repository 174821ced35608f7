from random import Random

import pytest

import corpus_pipeline
from shiftpay.llm.documents import load_table, materialize
from shiftpay.llm.sentence_pieces import decode
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    make_toxicity_examples,
    make_edge_case_documents,
    random_text,
)
from tests.support import make_dataframe, to_records, to_tuples

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
STAGES = dict(corpus_pipeline.STAGES)

RANDOM = Random(8)
ITEM = random_text(RANDOM, 30)
ARTICLE = random_text(RANDOM, 300)
LISTING = "\n".join(random_text(RANDOM, 7) for _ in range(30))
INJECTED_DOCUMENTS = {
    1000: ARTICLE,
    1001: replace_random_words(RANDOM, ARTICLE, 2),
    1002: LISTING,
    1003: LISTING,
    1004: f"{random_text(RANDOM, 80)}\n{LISTING}",
    1005: f"{random_text(RANDOM, 50)} {replace_random_words(RANDOM, ITEM, 2)} {random_text(RANDOM, 50)}",
    1006: f"{random_text(RANDOM, 900)} gruxko blortpe",
    1007: None,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts, labels = make_toxicity_examples(400, seed=9)
    rows = [
        (n, text, "xx", None, text and len(text))
        for n, text in [*enumerate(texts), *INJECTED_DOCUMENTS.items()]
    ]
    tables = {
        "documents": make_dataframe(spark, DOCUMENT_SCHEMA, rows),
        "labels": make_dataframe(
            spark, "doc_id bigint, toxic int", enumerate(map(int, labels))
        ),
        "benchmark": make_dataframe(spark, "item_id bigint, text string", [(0, ITEM)]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_stages_drop_expected_documents_and_pipeline_encodes_remainder(
    spark, data_dir, piece_model
):
    docs = load_table(spark, data_dir, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in to_tuples(
                docs.select("doc_id").subtract(result.select("doc_id"))
            )
        }
        docs = result
    assert dropped_ids == {
        "toxicity": {*range(0, 400, 4), 1006},
        "line_dedup": {1003},
        "near_duplicates": {1001},
        "decontamination": {1005},
    }
    texts = dict(to_tuples(docs.selectExpr("doc_id", "coalesce(text, '') AS text")))
    assert texts[1002] == LISTING and texts[1004].count("\n") < 10
    encoded = corpus_pipeline.run(spark, data_dir)
    assert (
        dict(
            to_tuples(
                encoded.select("doc_id", decode("token_ids", piece_model).alias("text"))
            )
        )
        == texts
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name):
    docs = make_edge_case_documents(spark)
    result = STAGES[name](spark, docs, data_dir)
    assert set(CONFLICTING_COLUMNS) < set(result.columns)
    assert {row["doc_id"] for row in to_records(result)} == {
        row["doc_id"] for row in to_records(docs)
    }
    assert not to_records(STAGES[name](spark, docs.limit(0), data_dir))
