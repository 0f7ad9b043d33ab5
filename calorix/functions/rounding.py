"""Exact and display rounding as JVM expressions.

* Means of readings are exact: each value is taken at its shortest decimal form and
  split into its whole part and its fraction, which are summed as decimals of their own.
  The mean is rounded half away from zero in whole numbers, so neither partitioning nor
  summation order can change a result.
* Display rounding is half to even applied to the shortest round-trip decimal
  form of a double (``bround``), so 0.0125 gives 0.012 and 0.0135 gives 0.014.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Whole parts, and fractions of values below and from ``FINE`` up: no value has more digits than these hold.
WHOLE = T.DecimalType(38, 0)
FRACTION = T.DecimalType(38, 28)
COARSE_FRACTION = T.DecimalType(38, 10)
FINE = 1e9
#: Ten billion values below this size fit one exact sum. Larger ones add up as doubles, beside that sum.
HUGE = 1e28
#: Huge values are scaled down by this power of two, which is exact, so that no sum of them overflows.
SHRINK = 2.0**60


def exact_mean(value: Column, scale: int = 2) -> Column:
    """Aggregate: mean of the finite values (nulls ignored), rounded half away from zero to ``scale`` decimals.

    Digits beyond the 28th decimal do not count. Values of ``HUGE`` and more count to the precision of
    a double, and not at all where they cancel out.
    """
    size = F.abs(value)
    one = F.lit(1).cast(T.DecimalType(1, 0))
    fraction = F.when(size < FINE, value.cast(FRACTION) % one).when(size < HUGE, value.cast(COARSE_FRACTION) % one)
    cut = value - value % F.lit(1.0)
    whole = F.when(size < FINE, cut.cast("long").cast(WHOLE)).when(size < HUGE, cut.cast(WHOLE))
    huge = F.coalesce(F.sum(F.when(size >= HUGE, value / SHRINK)), F.lit(0.0))
    mean = rounded_mean(F.sum(whole), F.sum(fraction), F.count(value), scale)
    return F.when(huge == 0, mean).otherwise(huge / F.count(value) * SHRINK + F.coalesce(mean, F.lit(0.0)))


def rounded_mean(whole: Column, fraction: Column, count: Column, scale: int = 2) -> Column:
    """``(whole + fraction) / count`` rounded half away from zero to ``scale`` decimals, as a double; null for no values.

    ``whole`` is a sum of whole numbers, ``fraction`` one of fractions, with up to 28 decimals.
    """
    unit = 10**scale
    # A sum so close to zero that doubles miss its sign rounds to zero either way.
    sign = F.when(whole.cast("double") + fraction.cast("double") < 0, F.lit(-1)).otherwise(F.lit(1))
    sign = sign.cast(T.DecimalType(1, 0))
    # Half units decide, so what is left of the fraction below them is dropped.
    halves = F.floor((fraction * sign).cast(FRACTION) * F.lit(2 * unit)).cast("long")
    total = (whole * sign).cast(WHOLE)
    plain = F.call_function("div", total.cast("long") * (2 * unit) + halves + count, count * 2).cast("double") / float(unit)
    # Sums beyond 64 bits: whole means first, then the rest, moved up by one so that it is not negative.
    rest = (total % count).cast("long")
    steps = F.call_function("div", rest * (2 * unit) + halves + count + count * (2 * unit), count * 2) - unit
    means = ((total - total % count) / count.cast(T.DecimalType(20, 0))).cast(WHOLE)
    large = F.concat((means * F.lit(unit) + steps).cast("string"), F.lit(f"E-{scale}")).cast("double")
    # Both ways round once: a division of doubles that are exact up to 2^53, and reading a decimal number.
    size = F.when(F.abs(whole) < 10 ** (15 - scale), plain).otherwise(large)
    return size * sign.cast("double") + F.lit(0.0)  # no negative zero


def half_up(x: Column, scale: int) -> Column:
    """Round half up at the shortest decimal form of a double."""
    return F.round(x, scale)


def half_even(x: Column, scale: int) -> Column:
    """Round half to even at the shortest decimal form of a double; nulls stay null."""
    return F.bround(x, scale)
