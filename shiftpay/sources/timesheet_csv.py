"""Parse timesheet CSV files using each file's own header.

Files are read from a ``content`` column or from a path; both produce the same *lines*
DataFrame. It has the file-level columns, ``missing_columns``, ``line_number``, ``line``,
``is_header`` and the five fields as trimmed strings. Every file, even an empty one, has exactly
one header row. Only *usable* files, whose header has all five required columns, yield data lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shiftpay.functions import csv_text
from shiftpay.functions.fields import HEADINGS
from shiftpay.operators.shifts import validate_shifts
from shiftpay.toolkit.filesystem import input_files
from shiftpay.toolkit.frames import extend, summarize

IS_USABLE = "missing_columns = ''"
# After validation, matches invalid lines and the header row of each unusable file.
IS_REJECTED = "reason != 'header'"

_FILE_PATH_EXPR = "_metadata.file_path AS file"
_LINES_PER_CHUNK = 10_000
_LARGE_FILE_BYTES = 16 << 20
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zst)\z"


def split_file_lines(files_df: DataFrame) -> DataFrame:
    """Split each file's ``content`` into parsed lines, reading the column only once.

    The content is split into chunks of lines, which are rebalanced before parsing so that
    one very large file does not cause skew.
    """
    return _parse_fields(_explode_lines(_rebalance_chunks(_split_content(files_df))))


def read_lines(
    spark: SparkSession, path: str, threshold_bytes: int = _LARGE_FILE_BYTES
) -> DataFrame:
    """Read the lines of a CSV file, directory or glob, with the source path in ``file``.

    Small files are read whole, in one pass without a shuffle. Large or compressed files are
    read line by line, in parallel if the format is splittable. Both methods produce the same
    lines for the same input.
    """
    is_large = f"_metadata.file_size > {threshold_bytes} OR _metadata.file_name rlike r'{_COMPRESSED_SUFFIX_PATTERN}'"
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    small_files_df = files_df.filter(f"NOT ({is_large})").selectExpr(
        _FILE_PATH_EXPR, "string(content) AS content"
    )
    lines_df = _explode_lines(
        _split_content(small_files_df.unionByName(_find_empty_files(files_df)))
    )
    large_files_df = files_df.filter(is_large).selectExpr(_FILE_PATH_EXPR)
    if not large_files_df.isEmpty():
        text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        lines_df = lines_df.unionByName(
            _number_split_lines(text_df.filter(is_large), large_files_df)
        )
    return _parse_fields(lines_df)


def read_timesheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the five text fields of every data line under a path, as input for ``read_shifts``."""
    return data_lines(read_lines(spark, path)).select("file", "line_number", *HEADINGS)


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines, excluding header rows."""
    return lines_df.filter("NOT is_header")


def unusable_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file that lacks required columns, listed in ``missing_columns``."""
    return lines_df.filter(f"NOT {IS_USABLE}").drop(
        "line_number", "line", "is_header", *HEADINGS
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Apply ``validate_shifts``, keeping the raw text only for lines that are not valid shifts.

    The ``reason`` of a header row is 'header' or 'unusable_file'.
    """
    reason_expr = f"if(is_header, if({IS_USABLE}, 'header', 'unusable_file'), reason)"
    validated_df = extend(validate_shifts(lines_df), reason=reason_expr)
    pruned_df = extend(validated_df, line="if(reason IS NULL, null, line)")
    return pruned_df.drop("shift_date", "start_time", "end_time", "start_ts", "end_ts")


def _locate_fields(files_df: DataFrame) -> DataFrame:
    positions = {
        column: f"int(array_position(_headings, '{column.lower()}'))"
        for column in HEADINGS.values()
    }
    missing_exprs = (
        f"if({position} = 0, '{column}', null)"
        for column, position in positions.items()
    )
    return extend(
        extend(files_df, _headings=csv_text.parse_header("_header")),
        _positions=f"array({', '.join(positions.values())})",
        missing_columns=f"concat_ws(',', {', '.join(missing_exprs)})",
    ).drop("_headings")


def _split_content(files_df: DataFrame) -> DataFrame:
    with_header_df = extend(
        extend(files_df, _header=csv_text.header("content")),
        _header_number=f"if(_header IS NULL, 1, {csv_text.header_line_number('content')})",
    )
    body_expr = (
        f"slice({csv_text.lines('content')}, _header_number + 1, octet_length(content))"
    )
    return extend(
        _locate_fields(with_header_df),
        _first_number="_header_number",
        _lines=f"concat(array(_header), if({IS_USABLE}, {body_expr}, array()))",
    ).drop("content", "_header")


def _rebalance_chunks(files_df: DataFrame) -> DataFrame:
    starts_expr = f"sequence(1, size(_lines), {_LINES_PER_CHUNK})"
    chunks_expr = (
        f"transform({starts_expr}, start -> slice(_lines, start, {_LINES_PER_CHUNK}))"
    )
    chunks_df = extend(
        files_df.selectExpr("*", f"posexplode({chunks_expr}) AS (_index, _chunk)"),
        _first_number=f"_first_number + _index * {_LINES_PER_CHUNK}",
        _lines="_chunk",
    )
    return chunks_df.drop("_index", "_chunk").hint(
        "rebalance", "_first_number", "_lines"
    )


def _explode_lines(files_df: DataFrame) -> DataFrame:
    lines_df = files_df.selectExpr("*", "posexplode_outer(_lines) AS (_offset, line)")
    numbered_df = extend(lines_df, line_number="bigint(_first_number + _offset)")
    return numbered_df.drop("_lines", "_first_number", "_offset")


def _number_split_lines(text_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add line numbers and header metadata to lines read from separate input splits.

    A blank sentinel line is appended to each file so that an empty file still has a header row.
    """
    sentinels_df = files_df.selectExpr("file", f"{2**63 - 1}L", "0L", "''")
    lines_df = text_df.selectExpr(
        _FILE_PATH_EXPR,
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _row",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    ).union(sentinels_df)
    blocks_df = summarize(
        lines_df,
        ["file", "_block"],
        _rows="count(*)",
        _first_row="min(_row)",
        _top="min(struct(_row, line)) FILTER (WHERE trim(line) != '')",
    )
    file_window = Window.partitionBy("file")
    cumulative_rows = F.sum("_rows").over(file_window.orderBy("_block"))
    blocks_df = extend(
        blocks_df, _shift=cumulative_rows + expr("1 - _rows - _first_row")
    )
    first_nonblank = expr(
        "min(if(_top IS NULL, null, struct(_top._row + _shift AS number, _top.line)))"
    )
    blocks_df = extend(blocks_df, _top=first_nonblank.over(file_window)).selectExpr(
        "file",
        "_block",
        "_shift",
        "trim(_top.line) AS _header",
        "coalesce(_top.number, 1) AS _header_number",
    )
    joined_df = lines_df.join(_locate_fields(blocks_df), ["file", "_block"])
    numbered_df = extend(
        joined_df,
        line_number="_row + _shift",
        line="if(_row + _shift = _header_number, _header, line)",
    )
    return numbered_df.drop("_block", "_row", "_shift", "_header")


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists as inputs but returns no rows for."""
    return extend(
        input_files(files_df).join(
            files_df.selectExpr(_FILE_PATH_EXPR), "file", "anti"
        ),
        content="''",
    )


def _parse_fields(lines_df: DataFrame) -> DataFrame:
    flagged_df = extend(lines_df, is_header="line_number = _header_number")
    split_df = extend(
        flagged_df.filter(f"is_header OR {IS_USABLE} AND trim(line) != ''"),
        _fields=f"if(is_header, null, {csv_text.split_raw_fields('line')})",
    )
    field_exprs = {
        field: csv_text.value(f"get(_fields, _positions[{index}] - 1)")
        for index, field in enumerate(HEADINGS)
    }
    return extend(split_df, **field_exprs).drop(
        "_fields", "_positions", "_header_number"
    )
