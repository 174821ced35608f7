"""Propose repairs for timesheet rows that failed to parse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftpay.functions import clock, fields
from shiftpay.functions.fields import HEADINGS, try_make_date
from shiftpay.operators.shifts import get_invalid_rows
from shiftpay.toolkit.frames import extend, extend_once

# Capture groups: hour, two-digit minute, one-digit minute, and the "a" or "p" of a 12-hour clock.
_TIME_PATTERN = (
    r"^(\d{1,2})(?:[:.,;h ]?(\d\d)(?::[0-5]\d)?|:(\d))? ?(?:([ap])\.?m\.?)?\z"
)
# Up to three numbers in any order, such as 2024-01-05, 1/5/2024, 5.1.24 or 5.1.
_DATE_PATTERN = r"^(\d{4}|\d{1,2})[-./, ]+(\d{1,2})(?:[-./, ]+(\d{4}|\d{1,2})?)?\.?\z"
_SPREADSHEET_EPOCH = "DATE '1899-12-30'"
_MINUTES_PER_DAY = 1440

_STATUS = """CASE
    WHEN proposed_date IS NULL OR proposed_start IS NULL OR proposed_end IS NULL THEN 'incomplete'
    WHEN doubts != '' THEN 'doubtful'
    ELSE 'rewritten'
END"""


def propose_repairs(timesheet: DataFrame, max_delay_days: int = 70) -> DataFrame:
    """Return each invalid row with its most likely date and times in the timesheet format.

    ``status`` is 'rewritten' if the row only needed reformatting, 'doubtful' if a value was
    inferred or looks wrong (see ``doubts``), and 'incomplete' if a field has no proposal.
    An ambiguous date resolves to the candidate nearest to the received date. An unparseable date
    is inferred as the latest date for which the shift would have ended by ``received_at``.
    """
    # Invalid rows are rare. Rebalancing them keeps the expensive expressions out of the scan's codegen stage.
    invalid_rows = get_invalid_rows(timesheet).hint("rebalance", "entry_id")
    parsed = _with_parsed_date(
        _with_parsed_time(_with_parsed_time(invalid_rows, "start"), "end")
    )
    duration_minutes = f"pmod(end_minute - start_minute - 1, {_MINUTES_PER_DAY}) + 1"
    end_offset_us = (
        f"(start_minute % {_MINUTES_PER_DAY} + {duration_minutes}) * {clock.MINUTE}L"
    )
    inferred_date = clock.date_of(f"{clock.to_micros('received_at')} - {end_offset_us}")
    parsed_date = (
        f"date_add(written_date, int(coalesce(start_minute, 0) div {_MINUTES_PER_DAY}))"
    )
    with_date = extend(parsed, day=f"coalesce({parsed_date}, {inferred_date})")

    warning_conditions = {
        "date_from_receipt": "written_date IS NULL AND day IS NOT NULL",
        "date_far_from_receipt": f"datediff(date(received_at), day) NOT BETWEEN -1 AND {max_delay_days}",
        "start_guessed": "start_guessed",
        "end_guessed": "end_guessed",
    }
    warning_exprs = ", ".join(
        f"if({condition}, '{name}', null)"
        for name, condition in warning_conditions.items()
    )
    formatted_date = "concat(day(day), '.', month(day), '.', year(day))"
    proposals = with_date.selectExpr(
        "entry_id",
        "site_id",
        *HEADINGS,
        "reason",
        f"if(year(day) BETWEEN 1900 AND 2999, {formatted_date}, null) AS proposed_date",
        f"{_format_time('start_minute')} AS proposed_start",
        f"{_format_time('end_minute')} AS proposed_end",
        f"concat_ws(',', {warning_exprs}) AS doubts",
    )
    return proposals.selectExpr("* EXCEPT (doubts)", f"{_STATUS} AS status", "doubts")


def _with_parsed_time(df: DataFrame, prefix: str) -> DataFrame:
    """Add ``<prefix>_minute``, which exceeds 1440 for times like 25:00, and ``<prefix>_guessed``."""
    text = _normalize_text(f"{prefix}_time")
    hour, minute, short_minute, am_pm = (
        _extract_group(text, _TIME_PATTERN, index) for index in range(1, 5)
    )
    parts = extend_once(
        df,
        hour=f"int({hour})",
        minute=f"int(coalesce({minute}, {short_minute}, '0'))",
        is_short=f"{short_minute} IS NOT NULL",
        half=am_pm,
    )
    hour_24 = "if(half IS NULL OR hour > 12, hour, hour % 12 + if(half = 'p', 12, 0))"
    is_in_range = "minute <= 60 AND hour <= CASE half WHEN 'a' THEN 12 WHEN 'p' THEN 23 ELSE 30 END"
    total_minutes = f"{hour_24} * 60 + minute"
    max_standard_minute = _MINUTES_PER_DAY - (prefix == "start")
    is_inferred = f"{is_in_range} AND (is_short OR minute = 60 OR {total_minutes} > {max_standard_minute})"
    parsed_columns = {
        f"{prefix}_minute": f"if({is_in_range}, {total_minutes}, null)",
        f"{prefix}_guessed": is_inferred,
    }
    return extend(parts, **parsed_columns).drop("hour", "minute", "is_short", "half")


def _with_parsed_date(df: DataFrame) -> DataFrame:
    """Add ``written_date``, falling back to lenient parsing only if strict parsing fails."""
    text = _normalize_text("shift_date")
    parts = extend_once(
        df,
        text=text,
        **{f"part{n}": _extract_group(text, _DATE_PATTERN, n) for n in (1, 2, 3)},
    )
    candidate_years = """CASE length(part3)
        WHEN 4 THEN array(int(part3))
        WHEN 2 THEN array(int(year(received_at) div 100 * 100 + int(part3)))
        ELSE array(year(received_at), year(received_at) - 1)
    END"""
    day_month_variants = ", ".join(
        try_make_date("y", f"part{m}", f"part{d}") for m, d in ((2, 1), (1, 2))
    )
    compact_date = try_make_date(
        "left(text, 4)", "substr(text, 5, 2)", "right(text, 2)"
    )
    candidate_dates = rf"""CASE
        WHEN text rlike r'^\d{{5}}\z' THEN array(date_add({_SPREADSHEET_EPOCH}, int(text)))
        WHEN text rlike r'^\d{{8}}\z' THEN array({compact_date})
        WHEN length(part1) = 4 THEN array({try_make_date("part1", "part2", "part3")})
        ELSE flatten(transform({candidate_years}, y -> array({day_month_variants})))
    END"""
    distance_key = (
        "reading -> struct(abs(datediff(date(received_at), reading)), reading)"
    )
    nearest_date = f"array_min(transform(array_compact({candidate_dates}), {distance_key})).reading"
    strict_date = fields.parse_date("trim(shift_date)")
    return extend(parts, written_date=f"coalesce({strict_date}, {nearest_date})")


def _normalize_text(text: str) -> str:
    """Lowercase text, map full-width digits and punctuation to ASCII, and collapse and trim whitespace."""
    half_width = (
        f"translate(lower({text}), '０１２３４５６７８９．：／－', '0123456789.:/-')"
    )
    return rf"trim(regexp_replace({half_width}, r'[\h\v]+', ' '))"


def _extract_group(text: str, pattern: str, index: int) -> str:
    return f"nullif(regexp_extract({text}, r'{pattern}', {index}), '')"


def _format_time(minute: str) -> str:
    return f"concat({minute} div 60 % 24, ':', lpad({minute} % 60, 2, '0'))"
