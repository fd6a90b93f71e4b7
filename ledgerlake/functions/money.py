"""Money columns: parsing Brazilian amount text and exact decimal arithmetic.

Every expression here is a native Spark expression, so it stays inside
whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# For sums over many rows and for ratios, which may exceed the money type.
WIDE_MONEY = "decimal(38,2)"
# Cents are split at this power of ten so that sums of their squares stay exact.
HALF = 10**9
WHOLE = "decimal(38,0)"
DEVIATION_BITS = 61  # a deviation in cents of the money type is below two to this power

# A plain decimal number once thousands points are dropped and the decimal
# comma has become a point: optional sign, digits, optional fraction and
# optional exponent. 'inf', 'NaN', '1_000' and 'R$ 1,00' do not qualify.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
PLAIN_NUMBER_SQL = PLAIN_NUMBER.replace("\\", "\\\\")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_brl_amount(text: str) -> Column:
    """Parse the Brazilian money cell column named ``text`` into ``decimal(18,2)``.

    Every '.' is a thousands separator and is removed; ',' is the decimal
    mark. Surrounding white space is ignored. Anything that is not a plain
    number, and any magnitude of 10^16 or more, gives 0. Rounding to cents is
    half away from zero on the exact decimal text.
    """
    s = f"regexp_replace(replace(replace(`{text}`, '.', ''), ',', '.'), '^\\\\s+|\\\\s+$', '')"
    return F.expr(
        f"coalesce(CASE WHEN {s} RLIKE '{PLAIN_NUMBER_SQL}' THEN try_cast({s} AS {MONEY}) END, "
        f"CAST(0 AS {MONEY}))"
    )


def money(c) -> Column:
    """Cast a numeric column to the money type (raises on overflow)."""
    return _col(c).cast(MONEY)


def _cents(c) -> Column:
    # Exact integer number of cents of a two-place decimal.
    return (_col(c) * F.lit(100)).cast("decimal(38,0)")


def rounded_ratio(numerator, denominator, kind: str = MONEY) -> Column:
    """``numerator / denominator`` rounded half away from zero to cents, exactly.

    The numerator is a two-place decimal and the denominator a positive whole
    number (a row count). The quotient is formed in whole cents with an integer
    remainder, so no intermediate rounding can move a half-cent tie.
    Null when the denominator is null or 0.
    """
    num = _cents(numerator)
    den = _col(denominator).cast("decimal(38,0)")
    mag = F.abs(num)
    r = F.pmod(mag, den)
    q = (mag - r) / den
    up = F.when(r * 2 >= den, F.lit(1)).otherwise(F.lit(0))
    whole = (q.cast("decimal(38,0)") + up) * F.signum(num).cast("decimal(38,0)")
    return F.when(den > 0, (whole / F.lit(100)).cast(kind))


def growth_percent(now, before) -> Column:
    """``(now - before) / before`` in per cent, rounded once half away from zero; null unless ``before`` > 0."""
    ten_thousandfold = ((_col(now) - _col(before)) * F.lit(10_000)).cast(WIDE_MONEY)
    whole_cents = (_col(before) * F.lit(100)).cast("decimal(38,0)")
    return F.when(_col(before) > 0, rounded_ratio(ten_thousandfold, whole_cents, WIDE_MONEY))


def mean_money(c) -> Column:
    """Aggregate: exact mean of a money column, rounded half up to cents."""
    return rounded_ratio(F.sum(_col(c)), F.count(_col(c)))


def _whole(c) -> Column:
    return c.cast(WHOLE)


def _halved(c: Column) -> tuple[Column, Column]:
    """A whole number as its high part (rounded down) and low part by HALF."""
    low = F.pmod(c, _whole(F.lit(HALF)))
    return _whole((c - low) / F.lit(HALF)), low


def _root_of_variance(sums: Column) -> Column:
    """Cents of the deviation from the exact sums over the two halves of the cents.

    It is the largest number whose lower rounding limit, squared, does not exceed the
    variance, found bit by bit. Both sides are multiplied by 4 n (n - 1) and compared
    in three parts by powers of HALF, so only whole numbers are involved.
    """
    n, high, low = sums["n"], sums["high"], sums["low"]
    pairs = _whole(n * (n - 1))
    parts = (
        4 * (n * sums["high_squares"] - high * high),
        8 * (n * sums["products"] - high * low),
        4 * (n * sums["low_squares"] - low * low),
    )

    def longer(found: Column, bit: Column) -> Column:
        x1, x0 = _halved(_whole(2 * (found + bit) - 1))
        squares = (x1 * x1, 2 * x1 * x0, x0 * x0)
        first, second, third = (_whole(a - pairs * _whole(b)) for a, b in zip(parts, squares))
        carried = _halved(_whole(second + _halved(third)[0]))[0]
        return F.when(first + carried >= 0, _whole(found + bit)).otherwise(found)

    bits = F.array(*(_whole(F.lit(1 << k)) for k in reversed(range(DEVIATION_BITS))))
    return F.when(n > 1, F.aggregate(bits, _whole(F.lit(0)), longer)).when(n == 1, _whole(F.lit(0)))


def stddev_money(c) -> Column:
    """Aggregate: sample standard deviation rounded half up to cents; 0 for one row.

    Exact at any magnitude of the money type, for groups of up to 10^9 rows.
    """
    high, low = (x.cast("decimal(19,0)") for x in _halved(_cents(_col(c).cast(MONEY))))
    terms = {"high": high, "low": low, "high_squares": high * high, "products": high * low, "low_squares": low * low}
    sums = F.struct(_whole(F.count(_col(c))).alias("n"), *(_whole(F.sum(_whole(x))).alias(name) for name, x in terms.items()))
    # The sums are named once, as they occur in every step of the search.
    return (F.transform(F.array(sums), _root_of_variance)[0] / F.lit(100)).cast(MONEY)
