"""Read and write the pay report as a single CSV file."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shiftpay.operators.report import WAGE_COLUMNS, sort_report
from shiftpay.operators.shifts import PERSON
from shiftpay.sources.tables import PERSON_SCHEMA, WAGE_SCHEMA
from shiftpay.toolkit.filesystem import FileSystem, ManagedFolder

# The header line of a report file.
HEADER = "Person ID,Person Name,Salary,Evening part,Overtime part"

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(report_df: DataFrame, path: str) -> None:
    """Write a report as a single sorted UTF-8 file, replacing any existing one.

    Rows are sorted and formatted in parallel, then the part files are concatenated. The final
    file is renamed into place, so a failed run raises and leaves the previous report intact.
    """
    fs = FileSystem(report_df.sparkSession, path)
    target = fs.absolute(path)
    if fs.is_folder(target):
        raise IsADirectoryError(f"the report path {path} is a folder")
    with ManagedFolder(
        report_df.sparkSession, posixpath.dirname(target), "_staging"
    ) as staging_dir:
        parts_dir = f"{staging_dir}/parts"
        sorted_df = sort_report(report_df).select(*PERSON, *WAGE_COLUMNS)
        sorted_df.write.csv(parts_dir, compression="none", **_CSV_OPTIONS)
        fs.write_text(f"{parts_dir}/header", f"{HEADER}\n")
        part_files = [name for name in fs.names(parts_dir) if name.startswith("part-")]
        ordered_files = [
            "header",
            *sorted(part_files, key=lambda name: int(name.split("-")[1])),
        ]
        fs.concatenate(
            [f"{parts_dir}/{name}" for name in ordered_files], f"{parts_dir}/report"
        )
        fs.rename(f"{parts_dir}/report", target, replace=True)


def read_report(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a report. Names with line breaks need ``multi_line``, which disables file splitting."""
    schema = f"{PERSON_SCHEMA}, {WAGE_SCHEMA}"
    return spark.read.csv(
        path, schema, header=True, multiLine=multi_line, **_CSV_OPTIONS
    )
