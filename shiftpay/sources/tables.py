"""Schemas and loaders for the time-tracking system's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.operators.shifts import read_shifts

PERSON_SCHEMA = "person_id string, person_name string"
WAGE_SCHEMA = (
    "salary decimal(18, 2), evening_part decimal(18, 2), overtime_part decimal(18, 2)"
)
TEXT_SCHEMA = "person_name string, person_id string, shift_date string, start_time string, end_time string"

SCHEMAS = {
    "timesheet": f"""
        entry_id bigint, {TEXT_SCHEMA}, site_id bigint, note string, received_at timestamp_ntz""",
    "timesheet_files": """
        file_id bigint, file_name string, site_id bigint, content string,
        received_at timestamp_ntz""",
    "timesheet_changes": f"""
        change_id bigint, entry_id bigint, change_kind string, {TEXT_SCHEMA}, site_id bigint,
        changed_at timestamp_ntz, received_at timestamp_ntz""",
    "planned_shifts": """
        plan_id bigint, person_id string, person_name string, start_ts timestamp_ntz,
        end_ts timestamp_ntz, site_id bigint""",
    "clock_punches": """
        punch_id bigint, person_id string, site_id bigint, direction string,
        punched_at timestamp_ntz, received_at timestamp_ntz""",
    "shift_reviews": """
        review_id bigint, entry_id bigint, rejected boolean, reviewed_at timestamp_ntz""",
    "employees": """
        person_id string, person_name string, site_id bigint, manager_id string,
        hired_on date, left_on date""",
    "sites": """
        site_id bigint, site_name string, district string, time_zone string, pay_scheme string,
        has_clock boolean""",
    "pay_policies": """
        policy_id bigint, pay_scheme string, valid_from date, hourly_wage decimal(6, 2),
        evening_extra decimal(6, 2), day_start_hour int, day_end_hour int, regular_q int,
        tier1_q int, tier2_q int, tier1_factor decimal(4, 2), tier2_factor decimal(4, 2),
        tier3_factor decimal(4, 2)""",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the ``timesheet`` table as shifts."""
    return read_shifts(load_table(spark, data_dir, "timesheet"))
