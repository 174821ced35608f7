"""Pay policy configuration and validation."""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

AMOUNT_TERMS = (
    "hourly_wage",
    "evening_extra",
    "tier1_factor",
    "tier2_factor",
    "tier3_factor",
)
TIME_TERMS = ("day_start_hour", "day_end_hour", "regular_q", "tier1_q", "tier2_q")
TERMS = AMOUNT_TERMS + TIME_TERMS
MODES = ("standard", "corrected")


@dataclass(frozen=True)
class PayPolicy:
    """A pay policy applied to all rows. Defaults to the standard rules.

    Durations (``_q``) are in quarter hours. Time outside ``day_start_hour`` to
    ``day_end_hour`` earns ``evening_extra`` on top of the wage. Daily time beyond
    ``regular_q`` is overtime, paid as multiples of the wage in three tiers, without the
    evening premium.

    The ``"standard"`` mode preserves two known bugs so that past pay runs can be reproduced:
    work after the second daytime window ends is double-counted, and a long night before the day
    can make normal hours negative. The ``"corrected"`` mode fixes both and changes nothing else.

    Durations are elapsed time in ``timezone``, regardless of the session time zone.
    """

    hourly_wage: Decimal = Decimal("3.75")
    evening_extra: Decimal = Decimal("1.15")
    day_start_hour: int = 6
    day_end_hour: int = 18
    regular_q: int = 32
    tier1_q: int = 8
    tier2_q: int = 8
    tier1_factor: Decimal = Decimal("1.25")
    tier2_factor: Decimal = Decimal("1.50")
    tier3_factor: Decimal = Decimal("2.00")
    mode: str = "standard"
    timezone: str = "UTC"

    def __post_init__(self) -> None:
        for term in AMOUNT_TERMS:
            object.__setattr__(self, term, _to_fixed_point(term, getattr(self, term)))
        self._check_terms()
        self._check_rates()
        self._check_timezone()

    @property
    def corrected(self) -> bool:
        return self.mode == "corrected"

    def _check_terms(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")
        for term in TIME_TERMS:
            value = getattr(self, term)
            if not isinstance(value, int) or value < 0:
                raise ValueError(
                    f"{term} must be a whole number of 0 or more, not {value!r}"
                )
        if not 0 < self.day_start_hour < self.day_end_hour < 24:
            raise ValueError("daytime needs 0 < day_start_hour < day_end_hour < 24")

    def _check_rates(self) -> None:
        factors = (1, self.tier1_factor, self.tier2_factor, self.tier3_factor)
        for rate in (
            self.evening_extra,
            *(self.hourly_wage * factor for factor in factors),
        ):
            if (rate / 4) % Decimal("0.000001"):
                raise ValueError(
                    f"a quarter of the hourly rate {rate} needs over six decimals"
                )

    def _check_timezone(self) -> None:
        if self.timezone == "UTC":
            return
        try:
            ZoneInfo(self.timezone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"unknown time zone {self.timezone!r}") from error


def _to_fixed_point(term: str, value: object) -> Decimal:
    """Validate and convert an amount to fixed point, so Spark reads a decimal, not a double."""
    text = f"{value:f}" if isinstance(value, Decimal) else str(value)
    if not re.fullmatch(r"[0-9]+(\.[0-9]{1,6})?", text):
        raise ValueError(
            f"{term} must be 0 or more with up to six decimals, not {value!r}"
        )
    return Decimal(f"{Decimal(text).normalize():f}")


class PolicyColumns:
    """A per-row pay policy that reads each term from the column of the same name."""

    corrected = False
    timezone = "UTC"

    def __init__(self) -> None:
        for term in TERMS:
            setattr(self, term, term)


Policy = PayPolicy | PolicyColumns

STANDARD_POLICY = PayPolicy()
PER_ROW_POLICY = PolicyColumns()
