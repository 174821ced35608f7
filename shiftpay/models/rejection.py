"""Predict the probability that a supervisor rejects a shift.

The model is a logistic regression on binary signals. Shifts with the same signals and verdict
are pre-aggregated into one weighted row, so the data is scanned once and the cost of each
optimizer iteration is independent of the input size.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shiftpay.functions.clock import HOUR, QUARTER, is_weekend, to_micros, minute_of_day
from shiftpay.operators.changes import get_latest_verdicts
from shiftpay.operators.shifts import PERSON_DAY
from shiftpay.toolkit.frames import extend, summarize
from shiftpay.toolkit.groups import Groups, apply_per_group
from shiftpay.toolkit.scratch import materialize

_SHIFT_SIGNALS = {
    **{
        f"over_{h}_hours": f"end_us - start_us > {h * HOUR}L"
        for h in (4, 9, 10, 12, 14, 16)
    },
    **{
        f"over_{h}_hours_late": f"{to_micros('received_at')} - end_us > {h * HOUR}L"
        for h in (0, 24, 48, 72, 168)
    },
    "off_the_grid": f"start_us % {QUARTER}L != 0 OR end_us % {QUARTER}L != 0",
    "starts_at_night": f"{minute_of_day('start_us')} NOT BETWEEN 5 * 60 AND 20 * 60",
    "weekend": is_weekend("work_date"),
    "anonymous": "person_id IS NULL OR person_name IS NULL",
}
_DAY_SIGNALS = {
    "split_day": "day_shifts > 1",
    "shared_id": "day_shifts > 4",
    "resubmitted": "copies > 1 AND day_shifts <= 4",
}

# Signal names, in the order of the model's coefficients.
SIGNALS = (*_SHIFT_SIGNALS, *_DAY_SIGNALS)


def train(shifts: DataFrame, reviews: DataFrame) -> LogisticRegressionModel:
    """Train on the shifts that have a verdict. If there are none, the model always predicts 0.5."""
    labelled_df = _with_signals(shifts).join(get_latest_verdicts(reviews), "entry_id")
    counts_df = summarize(
        labelled_df, ["signals", "rejected"], weight="double(count(*))"
    )
    prior_df = shifts.sparkSession.range(2, numPartitions=1).selectExpr(
        "0 AS signals", "id = 1", "0.5D"
    )
    training_df = extend(
        _with_features(materialize(counts_df.union(prior_df))), label="double(rejected)"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=25, tol=1e-4
    )
    return estimator.fit(training_df)


def score(model: LogisticRegressionModel, shifts: DataFrame) -> DataFrame:
    """Return ``entry_id`` and ``risk`` per shift. Pass complete person-days, as some signals need them."""
    scored_df = model.transform(_with_features(_with_signals(shifts)))
    return scored_df.select("entry_id", vector_to_array("probability")[1].alias("risk"))


def _with_signals(shifts: DataFrame) -> DataFrame:
    """Return ``entry_id`` and ``signals``, a bitmask with one bit for each of ``SIGNALS``."""

    def add_day_signals(df: DataFrame, day_groups: Groups) -> DataFrame:
        counts_df = day_groups.totals(df, ["start_us", "end_us"], copies="count(*)")
        return day_groups.totals(counts_df, day_shifts="count(*)").selectExpr(
            "entry_id", f"signals + {_bitmask_expr(_DAY_SIGNALS)} AS signals"
        )

    shift_signals_df = shifts.selectExpr(
        "entry_id",
        *PERSON_DAY,
        "start_us",
        "end_us",
        f"{_bitmask_expr(_SHIFT_SIGNALS)} AS signals",
    )
    return apply_per_group(shift_signals_df, PERSON_DAY, add_day_signals)


def _bitmask_expr(signals: dict[str, str]) -> str:
    return " + ".join(
        f"if({condition}, {1 << SIGNALS.index(name)}, 0)"
        for name, condition in signals.items()
    )


def _with_features(df: DataFrame) -> DataFrame:
    bits = ", ".join(
        f"double(getbit(signals, {index}))" for index in range(len(SIGNALS))
    )
    return extend(df, features=array_to_vector(expr(f"array({bits})")))
