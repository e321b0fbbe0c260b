"""Exact ratios rounded half-up, computed in integer arithmetic.

Rates are compared against thresholds (a 1 pp movement, a 0.20 missing rate), so
they must be exact: in binary floating point ``100 * (0.11 - 0.10) >= 1`` is false.
Every ratio here is built from whole counts, divided with integer floor division
and scaled into a ``DECIMAL``; doubles appear only when a mart is published.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(10,4)"
PP_TYPE = "decimal(12,2)"


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact floor division of non-negative integers (no floating point)."""
    n = numerator.cast("long")
    d = denominator.cast("long")
    exact = (n - F.pmod(n, d)).cast("decimal(38,0)") / d.cast("decimal(38,0)")
    return exact.cast("long")


def half_up_ratio(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half-up to ``places`` decimals.

    NULL when the denominator is NULL or not positive. Inputs are counts (>= 0).
    """
    scale = 10 ** places
    n = numerator.cast("long")
    d = denominator.cast("long")
    q = floor_div(n * (2 * scale) + d, d * 2)
    value = (q.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal(38,{places})")
    return F.when(d > 0, value)


def signed_half_up_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Like :func:`half_up_ratio` for a signed numerator; halves round away from zero."""
    n = numerator.cast("long")
    magnitude = half_up_ratio(F.abs(n), denominator, places)
    return F.when(n < 0, -magnitude).otherwise(magnitude)


def rate(numerator: Column, denominator: Column) -> Column:
    """A published rate: 4 decimal places, half-up, NULL on a zero denominator."""
    return half_up_ratio(numerator, denominator, 4).cast(RATE_TYPE)


def points_change(current_rate: Column, previous_rate: Column) -> Column:
    """100 x (current - previous) of two rounded rates, exact, 2 places."""
    return (F.lit(100) * (current_rate.cast(RATE_TYPE) - previous_rate.cast(RATE_TYPE))).cast(PP_TYPE)


def share_change_points(a: Column, b: Column, c: Column, d: Column) -> Column:
    """100 x (a / b - c / d), half-up to 2 places, exact; NULL if any term is NULL or b, d <= 0."""
    # Products of two counts need more than 64 bits on large cohorts; 19-digit factors fit a DECIMAL(38, 0).
    a, b, c, d = (x.cast("decimal(17,0)") for x in (a, b, c, d))
    scaled = F.abs(a * d - c * b) * F.lit(20_000).cast("decimal(5,0)")  # twice the hundredths of a point
    halves = F.expr("0").cast("decimal(38,0)") + scaled
    whole = (halves - F.pmod(halves, b * d)).cast("decimal(38,0)") / (b * d)
    points = F.floor((whole + 1) / 2).cast("decimal(20,0)") / 100
    signed = F.when(a * d < c * b, -points).otherwise(points)
    return F.when((b > 0) & (d > 0), signed).cast(PP_TYPE)
