"""Integer arithmetic on wall-clock timestamps.

A column ending in ``_us`` holds a timezone-naive timestamp as microseconds since
1970-01-01 00:00. Unlike ``timestampdiff`` and ``date_trunc``, arithmetic on it is exact, cheap
and independent of the session time zone.
"""

SECOND = 1_000_000
MINUTE = 60 * SECOND
QUARTER = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp: str) -> str:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return f"(({timestamp} - {_EPOCH}) div {_MICROSECOND_INTERVAL})"


def from_micros(us: str) -> str:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return f"({_EPOCH} + ({us}) * {_MICROSECOND_INTERVAL})"


def to_utc_micros(us: str, zone: str) -> str:
    """Convert local microseconds in ``zone`` to UTC. A null zone is treated as UTC.

    Nonexistent or ambiguous local times use the offset in effect before the transition.
    """
    return (
        f"coalesce(unix_micros(to_utc_timestamp(timestamp_micros({us}), {zone})), {us})"
    )


def whole(duration: str, unit: int) -> str:
    """Return the number of whole units in a duration, truncated towards zero."""
    return f"(({duration}) div {unit}L)"


def floor_to(us: str, unit: int) -> str:
    """Round a timestamp down to a multiple of ``unit``, including timestamps before 1970."""
    return f"(({us}) - pmod({us}, {unit}L))"


def ceil_to(us: str, unit: int) -> str:
    """Round a timestamp up to a multiple of ``unit``."""
    return floor_to(f"{us} + {unit - 1}L", unit)


def slots(first_us: str, last_us: str, unit: int) -> str:
    """Return the start of every ``unit``-sized time slot from ``first_us`` to ``last_us``, inclusive."""
    return f"sequence({floor_to(first_us, unit)}, {floor_to(last_us, unit)}, {unit}L)"


def date_of(us: str) -> str:
    """Return the calendar date of a timestamp."""
    return f"date_from_unix_date(int({whole(floor_to(us, DAY), DAY)}))"


def minute_of_day(us: str) -> str:
    """Return the minutes since midnight, from 0 to 1439."""
    return f"int({whole(f'pmod({us}, {DAY}L)', MINUTE)})"


def midnight(date: str) -> str:
    """Return the start of a date in epoch microseconds."""
    return f"(unix_date({date}) * {DAY}L)"


def month_of(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def is_weekend(date: str) -> str:
    """Check whether a date is a Saturday or a Sunday."""
    return f"(weekday({date}) >= 5)"
