"""Labor cost by shift, site, team and person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpay.analytics import costs
from shiftpay.sources.tables import load_shifts, load_table


def shift_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each day's pay to its shifts and their sites, in cents that sum to the daily total."""
    return costs.allocate_costs(load_shifts(spark, data_dir))


def labor_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cost and headcount by home site, district and month, with subtotals."""
    employees, sites = (
        load_table(spark, data_dir, name) for name in ("employees", "sites")
    )
    return costs.compute_cost_rollup(load_shifts(spark, data_dir), employees, sites)


def manager_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and pay of each employee's team, including indirect reports at any depth."""
    return costs.compute_team_costs(
        load_shifts(spark, data_dir), load_table(spark, data_dir, "employees")
    )


def top_overtime_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 people by overtime pay in each month, with their share of the total."""
    return costs.rank_overtime_earners(load_shifts(spark, data_dir))
