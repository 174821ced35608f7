"""Write monthly wages to a table partitioned by month."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shiftpay.operators.report import WAGE_COLUMNS, compute_monthly_wages
from shiftpay.operators.shifts import PERSON_MONTH, filter_by_month
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.sources.tables import PERSON_SCHEMA, WAGE_SCHEMA
from shiftpay.toolkit.filesystem import FileSystem
from shiftpay.toolkit.frames import empty_dataframe, observe

_PARTITION_PREFIX = "pay_month="
_SCHEMA = f"{PERSON_SCHEMA}, days bigint, {WAGE_SCHEMA}, pay_month date"


class MonthlyPayroll:
    """A plain Parquet table with one row per person and ``pay_month``."""

    def __init__(
        self, spark: SparkSession, path: str, policy: PayPolicy = STANDARD_POLICY
    ) -> None:
        self._spark = spark
        self._path = path
        self._policy = policy

    def run(
        self, shifts: DataFrame, month: date | None = None, allow_empty: bool = False
    ) -> None:
        """Compute wages for all months or a single month, overwriting only the matching partitions.

        A stored month that no longer has shifts usually indicates missing input, so it is left
        unchanged and an error is raised. With ``allow_empty``, it is overwritten with a placeholder
        row (null person, zero days and zero wages) that ``read`` filters out.
        """
        expected_months = set(self.months())
        if month is not None:
            month = month.replace(day=1)
            shifts = filter_by_month(shifts, month)
            expected_months = expected_months & {month}
        wages, observation = observe(
            compute_monthly_wages(shifts, self._policy), months="collect_set(pay_month)"
        )
        self._replace_months(wages)
        missing_months = sorted(
            expected_months - set(observation.get["months"] if expected_months else ())
        )
        if stale_months := [
            month for month in missing_months if self._pays_anybody(month)
        ]:
            if not allow_empty:
                month_labels = ", ".join(f"{month:%Y-%m}" for month in stale_months)
                raise ValueError(
                    f"no shifts for {month_labels}; the stored wages were left as they are"
                )
            placeholders = [
                (None, None, 0, *[Decimal(0)] * len(WAGE_COLUMNS), month)
                for month in stale_months
            ]
            self._replace_months(self._spark.createDataFrame(placeholders, _SCHEMA))

    def months(self) -> list[date]:
        """Return the stored months, oldest first."""
        names = FileSystem(self._spark, self._path).names(self._path)
        partitions = (name for name in names if name.startswith(_PARTITION_PREFIX))
        return [
            date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
            for name in partitions
        ]

    def read(self) -> DataFrame:
        """Read the stored wages, excluding placeholder rows."""
        reader = self._spark.read.schema(_SCHEMA)
        stored = (
            reader.parquet(self._path)
            if self.months()
            else empty_dataframe(self._spark, _SCHEMA)
        )
        return stored.filter("days > 0").select(*PERSON_MONTH, "days", *WAGE_COLUMNS)

    def _pays_anybody(self, month: date) -> bool:
        return not self.read().filter(f"pay_month = DATE '{month}'").isEmpty()

    def _replace_months(self, wages: DataFrame) -> None:
        writer = wages.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._path, mode="overwrite", partitionBy="pay_month")
