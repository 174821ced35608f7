"""SQL expressions for the pay rules: shift segments to bands, daily bands to hours, and hours to pay.

Money is represented as integer millionths of the currency unit, so sums are exact and as fast as
any integer sum. ``exact`` and ``cents`` convert it to decimals once, as the final step.
"""

from __future__ import annotations

from typing import NamedTuple

from shiftpay.functions.clock import HOUR, QUARTER, midnight, whole
from shiftpay.policy import Policy, PolicyColumns

# Midnight at the start of the work date, and the shift's start and end as microsecond offsets from it.
MIDNIGHT = midnight("work_date")
START = f"(start_us - {MIDNIGHT})"
END = f"(end_us - {MIDNIGHT})"

MILLIONTHS_PER_CENT = 10_000
_MILLIONTHS_PER_QUARTER_RATE = 250_000


class DaytimeBoundaries(NamedTuple):
    """Start and end of daytime on the work date and the following day."""

    day_start: str
    day_end: str
    next_day_start: str
    next_day_end: str


class ShiftSegments(NamedTuple):
    """A shift's whole quarter-hours before, between and after the daytime boundaries, in time order."""

    early_q: str = "early_q"
    first_day_q: str = "first_day_q"
    night_q: str = "night_q"
    second_day_q: str = "second_day_q"
    late_q: str = "late_q"

    @property
    def total(self) -> str:
        return f"({' + '.join(self)})"


class Bands(NamedTuple):
    """Quarter-hours per time band, in the order they count toward a day's regular hours."""

    evening_before_q: str = "evening_before_q"
    day_q: str = "day_q"
    evening_after_q: str = "evening_after_q"

    @classmethod
    def prefixed(cls, prefix: str) -> Bands:
        """Return prefixed column names for an additional set of bands."""
        return cls(*(f"{prefix}_{name}" for name in cls._fields))

    @property
    def total(self) -> str:
        return f"({' + '.join(self)})"


class Hours(NamedTuple):
    """A day's quarter-hours by pay rate."""

    normal_q: str = "normal_q"
    evening_q: str = "evening_q"
    ot25_q: str = "ot25_q"
    ot50_q: str = "ot50_q"
    ot100_q: str = "ot100_q"


class Pay(NamedTuple):
    """Pay per category of hours, including the base wage, in millionths."""

    normal: str
    evening: str
    overtime: str

    @property
    def total(self) -> str:
        return f"({' + '.join(self)})"


SHIFT_SEGMENTS = ShiftSegments()
BANDS = Bands()
HOURS = Hours()
RATES = ("normal_rate", "evening_rate", "ot25_rate", "ot50_rate", "ot100_rate")


def marks(policy: Policy) -> DaytimeBoundaries:
    """Return the daytime boundaries as microsecond offsets from the start of the work date."""
    boundary_hours = (policy.day_start_hour, policy.day_end_hour)
    return DaytimeBoundaries(
        *(
            f"(({offset} + {hour}) * {HOUR}L)"
            for offset in (0, 24)
            for hour in boundary_hours
        )
    )


def quarters_between(start: str, end: str) -> str:
    """Count the whole quarter-hours between two times in microseconds, with a minimum of 0."""
    return whole(f"greatest({end} - {start}, 0)", QUARTER)


def pieces(policy: Policy) -> ShiftSegments:
    """Split a shift at the daytime boundaries in wall-clock time, rounding each segment down separately."""
    starts = [START, *(f"greatest({START}, {boundary})" for boundary in marks(policy))]
    ends = [*(f"least({END}, {boundary})" for boundary in marks(policy)), END]
    return ShiftSegments(*map(quarters_between, starts, ends))


def bands(segments: ShiftSegments, policy: Policy) -> Bands:
    """Assign a shift's segments to time bands.

    The night segment counts before the day band if the shift starts in it and continues into the morning.
    """
    boundaries = marks(policy)
    night_first = (
        f"{START} >= {boundaries.day_end} AND {END} > {boundaries.next_day_start}"
    )
    daytime = [
        segments.first_day_q,
        segments.second_day_q,
        *([] if policy.corrected else [segments.late_q]),
    ]
    return Bands(
        evening_before_q=f"if({night_first}, {segments.night_q}, {segments.early_q})",
        day_q=f"({' + '.join(daytime)})",
        evening_after_q=f"if({night_first}, {segments.late_q}, {segments.night_q})",
    )


def tier_thresholds(policy: Policy) -> tuple[str, str, str]:
    """Return the daily quarter-hour totals above which each overtime tier applies."""
    first = f"bigint({policy.regular_q})"
    second = f"({first} + {policy.tier1_q})"
    return first, second, f"({second} + {policy.tier2_q})"


def split_into_tiers(total_q: str, policy: Policy) -> tuple[str, str, str]:
    """Return a day's quarter-hours in each of the three overtime tiers."""
    first, second, third = (
        f"greatest({total_q} - {threshold}, 0)" for threshold in tier_thresholds(policy)
    )
    return (
        f"least({first}, {policy.tier1_q})",
        f"least({second}, {policy.tier2_q})",
        third,
    )


def hours(day_bands: Bands, policy: Policy) -> Hours:
    """Allocate a day's bands to regular hours in order, and the remainder to overtime."""
    normal = (
        f"least({day_bands.day_q}, {policy.regular_q} - ({day_bands.evening_before_q}))"
    )
    if policy.corrected:
        normal = f"greatest({normal}, 0)"
    evening = f"(least({day_bands.total}, {policy.regular_q}) - {normal})"
    return Hours(normal, evening, *split_into_tiers(day_bands.total, policy))


def quarter_rates(policy: Policy) -> dict[str, str]:
    """Return an expression for each of the ``RATES``, in millionths per quarter-hour."""
    wage = policy.hourly_wage
    factors = (policy.tier1_factor, policy.tier2_factor, policy.tier3_factor)
    hourly_rates = (
        wage,
        f"{wage} + {policy.evening_extra}",
        *(f"{wage} * {f}" for f in factors),
    )
    rate_exprs = (
        f"bigint(({rate}) * {_MILLIONTHS_PER_QUARTER_RATE}L)" for rate in hourly_rates
    )
    return dict(zip(RATES, rate_exprs, strict=True))


def compute_pay(hours_worked: Hours, policy: Policy) -> Pay:
    """Multiply quarter-hours by their rates. Pay is linear, so the input may be summed over many days.

    If the policy varies by row, the ``RATES`` must be present as columns.
    """
    rates = (
        RATES if isinstance(policy, PolicyColumns) else quarter_rates(policy).values()
    )
    normal, evening, *overtime = (
        f"({q} * {rate})" for q, rate in zip(hours_worked, rates, strict=True)
    )
    return Pay(normal, evening, f"({' + '.join(overtime)})")


def compute_day_pay(policy: Policy, day_bands: Bands = BANDS) -> Pay:
    """Compute the pay for one person-day directly from its bands."""
    return compute_pay(hours(day_bands, policy), policy)


def exact(millionths: str) -> str:
    """Convert millionths to a decimal amount without rounding."""
    return f"cast(({millionths}) * 0.000001 AS decimal(18, 6))"


def cents(millionths: str) -> str:
    """Convert millionths to a decimal amount rounded half up to cents."""
    return round_to_cents(f"({millionths}) * 0.000001")


def round_to_cents(amount: str) -> str:
    """Round a decimal amount half up to cents."""
    return f"cast({amount} AS decimal(18, 2))"
