"""Queries for estimates, predictions and suggested corrections."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from shiftpay.analytics import adjustments, estimates
from shiftpay.analytics.repairs import propose_repairs
from shiftpay.functions.clock import MINUTE, whole
from shiftpay.models import rejection, shift_length, work_patterns, workload
from shiftpay.operators.changes import get_latest_verdicts
from shiftpay.operators.shifts import readable, validate_shifts
from shiftpay.sources.tables import load_shifts, load_table
from shiftpay.toolkit.frames import extend
from shiftpay.toolkit.scratch import new_run_folder


def daily_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of daily pay for each month."""
    return estimates.estimate_pay_quantiles(load_shifts(spark, data_dir))


def active_people_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct IDs that worked at each site in a rolling 28-day window up to each date."""
    return estimates.estimate_active_people(load_shifts(spark, data_dir))


def common_shift_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent start and end times at each site, for use as roster templates."""
    return estimates.find_common_shift_times(load_shifts(spark, data_dir))


def shift_rejection_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 3, 1),
) -> DataFrame:
    """Train on reviewed shifts before ``cutoff``, save the ``model`` and score the later shifts."""
    shifts = load_shifts(spark, data_dir)
    reviews = load_table(spark, data_dir, "shift_reviews")
    model_path = f"{new_run_folder(spark, output_dir, 'rejection')}/model"
    rejection.train(shifts.filter(f"work_date < DATE '{cutoff}'"), reviews).save(
        model_path
    )
    holdout_shifts = shifts.filter(f"work_date >= DATE '{cutoff}'")
    scores = rejection.score(LogisticRegressionModel.load(model_path), holdout_shifts)
    labeled_scores = scores.join(get_latest_verdicts(reviews), "entry_id", "left")
    return labeled_scores.select("entry_id", "rejected", "risk")


def impute_shift_end(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Predict shift length for rows without a valid end time, and for held-out shifts for evaluation.

    Only shifts before ``cutoff`` are used for training.
    """
    validated = validate_shifts(load_table(spark, data_dir, "timesheet"))
    medians = shift_length.train(
        readable(validated).filter(f"work_date < DATE '{cutoff}'")
    )
    kind_expr = f"""CASE
        WHEN reason IN ('missing_end', 'bad_end') THEN 'missing'
        WHEN reason IS NULL AND work_date >= DATE '{cutoff}' THEN 'held_out'
    END"""
    rows_to_predict = extend(validated, kind=kind_expr).filter("kind IS NOT NULL")
    return shift_length.predict(medians, rows_to_predict).selectExpr(
        "entry_id",
        "kind",
        f"int({whole('end_us - start_us', MINUTE)}) AS actual_minutes",
        "predicted_minutes",
    )


def site_hours_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Return forecast and actual quarter-hours per site and day for four weeks from ``cutoff``."""
    return workload.backtest(load_shifts(spark, data_dir), cutoff)


def work_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people into six groups by their shares of early, evening, weekend and overtime hours."""
    return work_patterns.cluster_profiles(
        work_patterns.build_work_profiles(load_shifts(spark, data_dir))
    )


def repair_unreadable_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely date and times for each invalid row, for manual review."""
    return propose_repairs(load_table(spark, data_dir, "timesheet"))


def provisional_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pay that invalid rows would add per person and month: confident, uncertain or unpriceable."""
    return adjustments.estimate_provisional_pay(
        load_table(spark, data_dir, "timesheet")
    )
