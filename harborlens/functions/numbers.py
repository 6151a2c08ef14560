"""Money and exact means.

Means are reported rounded half away from zero. Rounding a floating-point
mean makes the last digit depend on summation order, so every mean here is
kept as an exact decimal sum and a count and divided with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sign(c: Column) -> Column:
    return F.when(c > 0, F.lit(1)).when(c < 0, F.lit(-1)).otherwise(F.lit(0))


def round_half_away_units(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    """``numerator / denominator`` rounded half away from zero, in units of ``10^-digits``.

    Both arguments must be exact (integral or decimal); the result is an exact
    decimal(38,0), null when the denominator is null or zero. With
    ``n = |num| * 10^digits`` and ``d = |den|`` the rounded magnitude is
    ``floor((2n + d) / 2d)``, taken with ``pmod`` so nothing is ever rounded
    on the way.
    """
    num = _col(numerator)
    den = _col(denominator)
    n = F.abs(num).cast("decimal(38,6)") * F.lit(2 * 10**digits)
    d = F.abs(den).cast("decimal(38,6)")
    top = n + d
    bottom = d * F.lit(2)
    magnitude = ((top - F.pmod(top, bottom)) / bottom).cast(EXACT)
    return F.when(den != 0, (magnitude * (_sign(num) * _sign(den))).cast(EXACT))


def round_half_away(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` decimals, as double."""
    return round_half_away_units(numerator, denominator, digits).cast("double") / F.lit(float(10**digits))


def rounded_mean(exact_sum: Column | str, count: Column | str, digits: int, unit: int = 1) -> Column:
    """Mean of ``count`` values whose exact sum is ``exact_sum``, in ``unit``s, rounded.

    ``unit`` converts the summed quantity to the reported one, for example
    microseconds per day. Null when the count is zero.
    """
    count = _col(count)
    return F.when(
        count > 0,
        round_half_away(exact_sum, count.cast(EXACT) * F.lit(unit), digits),
    )


def exact_sum(c: Column | str) -> Column:
    """Sum that never overflows or rounds: integral values summed as decimal(38,0)."""
    return F.sum(_col(c).cast(EXACT))


def total_cost(freight: Column | str, customs: Column | str, inland: Column | str) -> Column:
    """Freight plus customs plus inland transport, exact to the cent; null if any part is null."""
    return _col(freight) + _col(customs) + _col(inland)


def uniform_amount(
    key: Column | str, salt: str, low: float, high: float, seed: int = 42
) -> Column:
    """A repeatable uniform draw in whole cents from ``[low, high]`` as decimal(12,2).

    The draw hashes ``seed:salt:key`` with MD5 and keeps 60 bits, so it depends
    only on its arguments: reruns, task retries and repartitioning change
    nothing, and another salt gives an independent value.
    """
    low_cents = round(low * 100)
    span = round(high * 100) - low_cents + 1
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), _col(key).cast("string")))
    bits = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    cents = F.lit(low_cents) + F.pmod(bits, F.lit(span))
    return (cents.cast("decimal(14,0)") / F.lit(100)).cast("decimal(12,2)")
