"""Salted and sliced query plans return the same rows after partial shuffle recomputation."""

import pytest

from shiftpay.plans.catalog import all_queries
from tests.support import to_multiset, run_sql_definition


def lose_every_other_map_output(spark) -> int:
    """Simulate executor loss by unregistering half of each shuffle's map outputs. Return the number lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffles = tracker.shuffleStatuses().values().iterator()
    lost_count = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        lost_count += shuffle.numAvailableMapOutputs()
        for map_index in range(0, len(shuffle.mapStatuses()), 2):
            shuffle.removeMapOutput(map_index, block_manager_id)
        lost_count -= shuffle.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return lost_count


@pytest.mark.parametrize(
    "name",
    [
        "overlapping_shifts",
        "pay_outside_employment",
        "punch_reconciliation",
        "shift_cost_allocation",
    ],
)
def test_partial_shuffle_recomputation_preserves_results(
    spark, awkward_dir, like_a_cluster, name
):
    df = all_queries()[name](spark, awkward_dir)
    expected = to_multiset(run_sql_definition(name, awkward_dir))
    for _ in range(2):
        assert to_multiset(df) == expected
        assert lose_every_other_map_output(spark) > 0
