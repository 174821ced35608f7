"""Parse timesheet text fields. Invalid input returns null instead of raising an error."""

from string import ascii_lowercase, ascii_uppercase

from shiftpay.functions.clock import HOUR, MINUTE

# Maps the five timesheet columns to their CSV header names.
HEADINGS = {
    "person_name": "Person Name",
    "person_id": "Person ID",
    "shift_date": "Date",
    "start_time": "Start",
    "end_time": "End",
}

_DATE_PATTERN = r"^\d{1,2}\.\d{1,2}\.(?:19|2\d)\d\d\z"
_START_TIME_PATTERN = r"^(?:[01]?\d|2[0-3]):[0-5]\d\z"
_END_TIME_PATTERN = r"^(?:(?:[01]?\d|2[0-3]):[0-5]\d|24:00)\z"


def trim_to_null(text: str) -> str:
    """Trim surrounding spaces, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def parse_date(text: str) -> str:
    """Parse a valid date from 1900 to 2999 formatted like ``5.1.2024`` or ``05.01.2024`` (day first)."""
    day = f"substring_index({text}, '.', 1)"
    month = f"substring_index(substring_index({text}, '.', 2), '.', -1)"
    year = f"substring_index({text}, '.', -1)"
    return (
        f"if({text} rlike r'{_DATE_PATTERN}', {try_make_date(year, month, day)}, null)"
    )


def try_make_date(year: str, month: str, day: str) -> str:
    """Build a date from its parts, returning null if it is not a valid date."""
    return f"try_cast(concat({year}, '-', {month}, '-', {day}) AS date)"


def parse_start(text: str) -> str:
    """Parse a time from ``0:00`` to ``23:59`` into an ``hhmm`` integer."""
    return _parse_time(text, _START_TIME_PATTERN)


def parse_end(text: str) -> str:
    """Parse a time from ``0:00`` to ``24:00`` into an ``hhmm`` integer."""
    return _parse_time(text, _END_TIME_PATTERN)


def micros_since_midnight(hhmm: str) -> str:
    """Convert an ``hhmm`` integer to microseconds since midnight. ``24:00`` wraps to 0."""
    return f"({hhmm} div 100 % 24 * {HOUR}L + {hhmm} % 100 * {MINUTE}L)"


def _parse_time(text: str, pattern: str) -> str:
    return f"if({text} rlike r'{pattern}', try_cast(replace({text}, ':', '') AS int), null)"
