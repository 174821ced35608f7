"""Verify that operators return the same rows when lost shuffle output is recomputed."""

from functools import partial

import pytest

from shiftpay.llm.documents import load_table
from shiftpay.llm.jaccard import link_near_duplicates
from shiftpay.llm.line_dedup import dedup_lines
from shiftpay.llm.pii import find_pii
from shiftpay.llm.sentence_pieces import encode
from shiftpay.llm.substring_dedup import remove_repeats
from tests.llm.samples import records_sorted_by_id
from tests.test_lost_executors import lose_every_other_map_output


@pytest.mark.parametrize(
    "name", ["jaccard", "line_dedup", "pii", "sentence_pieces", "substring_dedup"]
)
def test_partial_shuffle_recomputation_preserves_results(
    spark, small_dir, piece_model, span_model, name
):
    operators = {
        "jaccard": link_near_duplicates,
        "line_dedup": dedup_lines,
        "pii": partial(find_pii, model=span_model),
        "sentence_pieces": partial(encode, model=piece_model, block_bytes=20_000),
        "substring_dedup": remove_repeats,
    }
    result = operators[name](
        load_table(spark, small_dir, "documents").repartition(5, "source")
    )
    expected = records_sorted_by_id(result)
    assert lose_every_other_map_output(spark) > 0
    assert records_sorted_by_id(result) == expected
