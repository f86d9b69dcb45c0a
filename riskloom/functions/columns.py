"""Column builders shared by every job.

All of them are native Spark expressions, so they stay inside whole-stage codegen.
Percentages and means that are published as fixed-point decimals are computed from
exact integer numerators and denominators, so they round exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The loan status that counts as a default, compared exactly (case and spaces matter).
DEFAULT_STATUS = "Charged Off"
# Status labels written at load for targets 1 and 2.
PAID_STATUS = "Fully Paid"

# Risk-tier cut points on the unrounded probability, and the tier names.
LOW_CUT = 0.25
HIGH_CUT = 0.50
TIER_LOW, TIER_MEDIUM, TIER_HIGH = "Low", "Medium", "High"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_flag(status: str | Column = "loan_status") -> Column:
    """1 when the loan status is exactly ``Charged Off``, else 0 (NULL gives 0)."""
    return F.when(col(status) == F.lit(DEFAULT_STATUS), F.lit(1)).otherwise(F.lit(0))


def status_from_target(target: str | Column) -> Column:
    """Loan status from the raw target: 1 -> Fully Paid, 2 -> Charged Off, else NULL."""
    t = col(target)
    return F.when(t == 1, F.lit(PAID_STATUS)).when(t == 2, F.lit(DEFAULT_STATUS))


def default_from_target(target: str | Column) -> Column:
    """0/1 default flag from the raw target: 1 -> 0, 2 -> 1, anything else NULL."""
    t = col(target)
    return F.when(t == 1, F.lit(0)).when(t == 2, F.lit(1))


def term_label(months: str | Column) -> Column:
    """Duration in months as text, e.g. 24 -> '24 months'."""
    return F.concat(col(months).cast("string"), F.lit(" months"))


def probability_points(p: str | Column) -> Column:
    """A stored probability (decimal with four places) as whole basis points."""
    return (col(p) * F.lit(10000)).cast("bigint")


def rounded_ratio(numerator: str | Column, denominator: str | Column, scale: int,
                  precision: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both inputs must be integer valued. The rounded quotient is formed by exact
    integral division on 38-digit decimals, so there is exactly one rounding step.
    A zero, negative or NULL denominator gives NULL.
    """
    num = col(numerator).cast("decimal(38,0)")
    den = col(denominator).cast("decimal(38,0)")
    twice = F.lit(Decimal(2 * 10 ** scale)).cast(f"decimal({scale + 2},0)")
    magnitude = (F.abs(num) * twice + den).cast("decimal(38,0)")
    halves = (den * F.lit(2)).cast("decimal(38,0)")
    quotient = _exact_floor_div(magnitude, halves) * F.signum(num).cast("decimal(38,0)")
    # Multiplying by an exact decimal unit avoids the precision-loss rule of decimal
    # division, which would cut the result to six places before the final cast.
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale},{scale})")
    value = (quotient.cast("decimal(28,0)") * unit).cast(f"decimal({precision},{scale})")
    return F.when(den > 0, value)


def _exact_floor_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for non-negative integral decimals, without rounding."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def rate_pct(part: str | Column, total: str | Column) -> Column:
    """``100 * part / total`` as decimal(5,2), half away from zero; NULL when total is 0."""
    return rounded_ratio(col(part) * F.lit(100), total, 2, 5)


def mean_points_pct(points_sum: str | Column, n: str | Column, scale: int = 2,
                    precision: int = 5) -> Column:
    """Mean of ``100 * p`` from a sum of basis points over ``n`` probabilities."""
    return rounded_ratio(points_sum, col(n) * F.lit(100), scale, precision)


def mean_amount(cents_sum: str | Column, n: str | Column) -> Column:
    """Mean amount (decimal(16,6), half up) from a sum of whole cents over ``n`` values."""
    return rounded_ratio(cents_sum, col(n) * F.lit(100), 6, 16)


def amount_cents(amount: str | Column) -> Column:
    """A decimal(12,2) amount as whole cents (exact)."""
    return (col(amount) * F.lit(100)).cast("decimal(38,0)")


def cents_to_amount(cents: str | Column) -> Column:
    """Whole cents back to a decimal(22,2) amount."""
    unit = F.lit(Decimal("0.01")).cast("decimal(2,2)")
    return (col(cents).cast("decimal(28,0)") * unit).cast("decimal(22,2)")


def risk_tier(p: str | Column, low: float = LOW_CUT, high: float = HIGH_CUT) -> Column:
    """Tier from an unrounded probability; NULL and NaN fall through to High."""
    x = col(p)
    return (F.when(x < F.lit(low), F.lit(TIER_LOW))
            .when(x < F.lit(high), F.lit(TIER_MEDIUM))
            .otherwise(F.lit(TIER_HIGH)))


def round_probability(p: str | Column) -> Column:
    """Probability rounded half to even to four places, stored as decimal(5,4)."""
    x = col(p).cast("double")
    points = F.rint(x * F.lit(10000.0)).cast("bigint")
    rounded = (points.cast("decimal(9,0)") / F.lit(10000)).cast("decimal(5,4)")
    return F.when(~F.isnan(x), rounded)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    day = F.lit(86_400_000_000)
    days = ((micros - F.pmod(micros, day)) / day).cast("int")
    return F.date_from_unix_date(days)


def business_date(file_name: str | Column) -> Column:
    """Date in a landed file's name: the first run of exactly eight digits after the
    last '/', read as yyyymmdd; NULL when there is none or it is no calendar date."""
    base = F.substring_index(col(file_name), "/", -1)
    digits = F.regexp_extract(base, r"(?<![0-9])([0-9]{8})(?![0-9])", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
