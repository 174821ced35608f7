"""Tests for timesheet CSV ingestion and report output. All test files are synthetic."""

import gzip
import sys
from decimal import Decimal
from pathlib import Path

import pytest

from shiftpay import (
    UnreadableInput,
    cli,
    read_report,
    read_timesheet,
    run_payroll,
    write_report,
)
from shiftpay.sources.export import export_files
from shiftpay.sources.tables import PERSON_SCHEMA, WAGE_SCHEMA, load_table
from shiftpay.sources.timesheet_csv import split_file_lines, read_lines, unusable_files
from shiftpay.toolkit.filesystem import FileSystem
from shiftpay.toolkit.scratch import materialize_with
from tests import awkward
from tests.support import (
    to_multiset,
    run_sql_definition,
    make_dataframe,
    to_records,
    settings,
    to_tuples,
)

HEADER = "Person Name,Person ID,Date,Start,End\n"
REPORT_HEADER = "Person ID,Person Name,Salary,Evening part,Overtime part\n"


@pytest.fixture
def source(tmp_path: Path) -> Path:
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        HEADER
        + 'Ann,2,26.3.2014,4:00,6:00\n"Ek, ""Bö""",10,1.3.2014,9:00,10:00\n,,1.3.2014,9:00,9:15'
    )
    (input_dir / "b.csv").write_text(
        "\ufeffEND, Task, start, Date, Person ID, Person Name\r\n"
        '17:00, "a, b", 10:00, 26.3.2014, 2, Ann\r\n\r\n3:00,, 20:00, 26.03.2014, 2, "Ann"\r\n'
    )
    return input_dir


REPORT = (
    REPORT_HEADER
    + ',,0.94,0.00,0.00\n10,"Ek, ""Bö""",3.75,0.00,0.00\n2,Ann,82.93,9.80,50.63\n'
)


def test_overwrites_existing_report_without_leaving_extra_files(
    spark, source, tmp_path
):
    report_path = tmp_path / "out" / "report.csv"
    report_path.parent.mkdir()
    report_path.write_text("earlier")
    assert run_payroll(spark, str(source), str(report_path)).isEmpty()
    assert report_path.read_text() == REPORT
    assert list(report_path.parent.iterdir()) == [report_path]
    assert [row[1] for row in to_tuples(read_report(spark, str(report_path)))] == [
        None,
        'Ek, "Bö"',
        "Ann",
    ]


@pytest.mark.parametrize("join", ["_link", "_copy"])
def test_part_files_are_concatenated_in_order(
    spark, source, tmp_path, monkeypatch, join
):
    monkeypatch.setattr(FileSystem, "concatenate", getattr(FileSystem, join))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run_payroll(spark, f"{source}/*.csv", str(tmp_path / "report.csv"))
    assert (tmp_path / "report.csv").read_text() == REPORT


@pytest.mark.parametrize("line_breaks", [[], ["a\nb", "\r\n", "\n"]])
def test_report_round_trip_preserves_edge_case_names(spark, tmp_path, line_breaks):
    texts = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "#1",
        "null",
        "\t",
        "a\rb",
        "a\r",
        "\u2028",
        "\ufeff",
        "\0",
        "😀",
    ]
    rows = [
        (text, text, *[Decimal("0.50")] * 3)
        for text in [*texts, *line_breaks, "x" * 70_000, None]
    ]
    report = make_dataframe(spark, f"{PERSON_SCHEMA}, {WAGE_SCHEMA}", rows)
    write_report(report, str(tmp_path / "report.csv"))
    assert to_multiset(
        read_report(spark, str(tmp_path / "report.csv"), bool(line_breaks))
    ) == to_multiset(report)


def test_empty_timesheet_produces_header_only_report(spark, tmp_path):
    (tmp_path / "hours.csv").write_text(HEADER)
    run_payroll(spark, str(tmp_path / "hours.csv"), str(tmp_path / "report.csv"))
    assert (tmp_path / "report.csv").read_text() == REPORT_HEADER


def test_invalid_lines_and_files_are_recorded_as_rejects_and_not_paid(
    spark, source, tmp_path
):
    (source / "bad.csv").write_text(f"\n{HEADER}\nAnn,2,31.2.2014,4:00,6:00\n")
    (source / "empty.csv").write_text("")
    (source / "short.csv").write_text(
        "Person Name,Person ID,Date,Start\nAnn,2,1.3.2014,4:00\n"
    )
    run_payroll(spark, str(source), str(tmp_path / "report.csv"))
    assert (tmp_path / "report.csv").read_text() == REPORT
    rejects = spark.read.parquet(str(tmp_path / "report.csv.rejects")).orderBy("file")
    assert [(Path(row[0]).name, *row[1:4]) for row in to_tuples(rejects)] == [
        ("bad.csv", 4, "bad_date", ""),
        ("empty.csv", 1, "unusable_file", HEADER.strip()),
        ("short.csv", 1, "unusable_file", "End"),
    ]


def test_strict_mode_raises_on_invalid_line_without_writing_output(
    spark, source, tmp_path
):
    (source / "bad.csv").write_text(f"{HEADER}Ann,2,1.3.2014,4:00,soon\n")
    with pytest.raises(UnreadableInput, match=r"bad\.csv, line 2: bad_end: Ann,2"):
        run_payroll(spark, str(source), str(tmp_path / "report.csv"), strict=True)
    assert list(tmp_path.iterdir()) == [source]


def test_failed_publish_raises_and_preserves_existing_report(
    spark, source, tmp_path, monkeypatch
):
    def raise_disk_full(*args, **kwargs):
        raise OSError("disk full")

    report_path = tmp_path / "report.csv"
    report_path.write_text("earlier")
    monkeypatch.setattr(FileSystem, "rename", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        run_payroll(spark, str(source), str(report_path))
    assert report_path.read_text() == "earlier"
    assert set(tmp_path.iterdir()) == {source, report_path}


def test_report_does_not_overwrite_directory(spark, source):
    with pytest.raises(IsADirectoryError):
        run_payroll(spark, str(source), str(source))
    assert len(list(source.iterdir())) == 2


def test_reads_gzip_compressed_files(spark, source):
    expected = to_multiset(read_timesheet(spark, str(source / "b.csv")).drop("file"))
    (source / "c.csv.gz").write_bytes(gzip.compress((source / "b.csv").read_bytes()))
    assert (
        to_multiset(read_timesheet(spark, str(source / "c.csv.gz")).drop("file"))
        == expected
    )


@pytest.mark.parametrize(
    ("large_bytes", "suffix"), [(10**9, ""), (600, ""), (0, ""), (10**9, ".gz")]
)
def test_line_parsing_is_consistent_across_read_strategies(
    spark, tmp_path, large_bytes, suffix
):
    line = "Ann,2,1.3.2014,4:00,6:00"
    contents = [content for _, _, _, content, _ in awkward.tables()["timesheet_files"]]
    contents += ["\ufeff", "\r", "\ufeff \r", f" {HEADER.strip()} \r", f"{HEADER}\r"]
    contents += [
        f"{HEADER}{line}{end}" for end in ("\r", "\r\r", "\r\r\n", f"\r{line}")
    ]
    for file_id, content in enumerate(contents):
        data = (content or "").encode()
        (tmp_path / f"{file_id}{suffix}").write_bytes(
            gzip.compress(data) if suffix else data
        )
    (tmp_path / f"{len(contents)}{suffix}").touch()

    expected = split_file_lines(
        make_dataframe(
            spark, "file_id bigint, content string", enumerate([*contents, ""])
        )
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = read_lines(spark, str(tmp_path), large_bytes)
        actual = lines.selectExpr(
            "bigint(regexp_extract(file, '/([0-9]+)[^/]*$')) AS file_id", "*"
        )
        assert to_multiset(actual.select(expected.columns)) == to_multiset(expected)


def test_payroll_run_materializes_only_totals_and_rejects(
    spark, source, tmp_path, monkeypatch
):
    (source / "many.csv").write_text(
        HEADER + "Ann,2,1.3.2014,4:00,6:00\n" * 500 + "Ann,2,never,4:00,6:00\n"
    )
    job_module = sys.modules[run_payroll.__module__]
    row_counts = []

    def count_and_materialize(df, **aggregates):
        row_counts.append(df.count())
        return materialize_with(df, **aggregates)

    monkeypatch.setattr(job_module, "materialize_with", count_and_materialize)
    assert run_payroll(spark, str(source), str(tmp_path / "report.csv")).count() == 1
    assert row_counts == [4]


def test_large_file_is_split_across_partitions_with_lines_preserved(spark):
    content = HEADER + "".join(
        f"Ann,{number},5.1.2024,9:00,17:00\n" for number in range(2, 25_000)
    )
    files = make_dataframe(spark, "file_id bigint, content string", [(1, content)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lines = to_records(
            split_file_lines(files).selectExpr("*", "spark_partition_id() AS task")
        )
    assert sorted(line["line_number"] for line in lines) == list(range(1, 25_000))
    assert all(
        line["is_header"] or int(line["person_id"]) == line["line_number"]
        for line in lines
    )
    assert len({line["task"] for line in lines}) > 1


def test_export_preserves_exact_file_contents(spark, awkward_dir, tmp_path):
    export_dir = tmp_path / "100% é"
    files = load_table(spark, awkward_dir, "timesheet_files")
    export_files(files, str(export_dir))
    expected = {
        f"{row['file_id']}.csv": (row["content"] or "").encode()
        for row in to_records(files)
    }
    assert {path.name: path.read_bytes() for path in export_dir.iterdir()} == expected
    with pytest.raises(FileExistsError):
        export_files(files, str(export_dir))


def test_unusable_files_are_reported(spark, awkward_dir):
    files = load_table(spark, awkward_dir, "timesheet_files").select(
        "file_id", "content"
    )
    audit = to_tuples(run_sql_definition("file_intake_audit", awkward_dir))
    assert set(to_tuples(unusable_files(split_file_lines(files)))) == {
        row[:2] for row in audit if row[1]
    }


def test_cli_commands_and_error_handling(spark, source, small_dir, tmp_path, capsys):
    cli.main(
        ["report", str(source), str(tmp_path / "report.csv"), "--hourly-wage", "7.50"]
    )
    assert '10,"Ek, ""Bö""",7.50,0.00,0.00\n' in (tmp_path / "report.csv").read_text()

    cli.main(["query", "daily_pay", small_dir, "--save", str(tmp_path / "days")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "days"))) == to_multiset(
        run_sql_definition("daily_pay", small_dir)
    )

    cli.main(
        ["query", "timesheet_history", small_dir, "--tables", str(tmp_path / "history")]
    )
    cli.main(
        [
            "restore",
            str(tmp_path / "history"),
            "2030-01-01",
            "--save",
            str(tmp_path / "known"),
        ]
    )
    snapshot = spark.read.parquet(str(tmp_path / "known"))
    assert to_multiset(snapshot) == to_multiset(
        run_sql_definition("merge_timesheet_changes", small_dir)
    )

    cli.main(["list"])
    assert "stream_payroll" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(
            ["report", str(source), str(tmp_path / "other.csv"), "--day-end-hour", "5"]
        )
    with pytest.raises(SystemExit):
        cli.main(["report", str(tmp_path / "absent.csv"), str(tmp_path / "other.csv")])
    assert "nothing was published: [PATH_NOT_FOUND]" in capsys.readouterr().err
