"""Exact money arithmetic and half-away-from-zero rounding.

Amounts are stored as doubles but are decimal quantities.  Summing them as
doubles drifts in the last place and makes rounding at half cents depend on
the order of addition, so sums are taken over ``decimal(24,6)``; a double
with up to six decimals converts to it exactly, up to 10^18.

Rounded ratios (averages, shares, growth rates) are computed as
``floor((2|n|·10^d + |m|) / (2|m|)) / 10^d`` with the sign restored, in exact
decimal arithmetic, so the result does not depend on how the engine rounds an
intermediate quotient.  Each Spark helper has a DuckDB twin producing SQL
text, used by the reference queries that test the reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,6)"
WIDE = "decimal(38,6)"
FACTOR = "decimal(18,6)"
PRODUCT = "decimal(28,12)"
#: A number of repeats that a product can be multiplied by without losing digits.
REPEATS = "decimal(9,0)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c: str | Column) -> Column:
    """A double amount as an exact decimal with six fractional digits; NULL if
    it is not a number or beyond 10^18, so that one bad amount stops no job."""
    return col(c).try_cast(MONEY)


def dec_product(a: str | Column, b: str | Column) -> Column:
    """Exact product of two amounts with all of its twelve fractional digits;
    NULL if a factor is beyond 10^12 or the product beyond 10^16."""
    return (col(a).try_cast(FACTOR) * col(b).try_cast(FACTOR)).try_cast(PRODUCT)


def dec_sum(c: str | Column) -> Column:
    """Exact sum of a double column."""
    return F.sum(dec(c))


def dec_rest(*factors: str | Column) -> Column:
    """What :func:`dec` (of one column) or :func:`dec_product` (of two) leaves
    out: digits after the sixth, amounts beyond 10^18 and NaN.  0 as a rule."""
    held = dec(factors[0]) if len(factors) == 1 else dec_product(*factors)
    value, whole = F.lit(1.0), F.lit(True)
    for c in factors:
        value = value * col(c).cast("double")
        whole = whole & dec(c).cast("double").eqNullSafe(col(c).cast("double"))
    if len(factors) > 1:
        whole = whole & (held.isNotNull() | value.isNull())
    return F.when(whole, F.lit(0.0)).otherwise(value - F.coalesce(held.cast("double"), F.lit(0.0)))


def full_sum(c: str | Column) -> Column:
    """Unrounded sum as a double: exact for amounts that :func:`dec` holds, plus
    the rest of the others.  NaN if an amount is NaN."""
    exact = F.coalesce(dec_sum(c).cast("double"), F.lit(0.0))
    return F.when(F.count(col(c)) > 0, exact + F.sum(dec_rest(c)))


def unrounded(exact: str, rest: str) -> Column:
    """An exact decimal sum plus its rest as a double; NULL if nothing was summed."""
    return F.coalesce(col(exact).cast("double") + F.coalesce(rest, F.lit(0.0)), F.when(col(rest) != 0, col(rest)))


def rounded(exact: Column, rest: Column, digits: int) -> Column:
    """An exact decimal sum plus the rest that decimals could not hold, rounded
    half away from zero.  Without a rest no double is involved."""
    return F.when(F.coalesce(rest, F.lit(0.0)) == 0, F.round(exact, digits).cast("double")).otherwise(
        F.round(F.coalesce(exact.cast("double"), F.lit(0.0)) + rest, digits))


def rounded_sum(c: str | Column, digits: int) -> Column:
    """Sum of a double column, rounded once; no amount is left out."""
    return rounded(dec_sum(c), F.sum(dec_rest(c)), digits)


def round_ratio(num: str | Column, den: str | Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals.

    Both operands are exact (decimals or integers).  NULL when either is NULL
    or the denominator is zero.
    """
    n = col(num).cast(WIDE)
    m = col(den).cast(WIDE)
    scale = 10 ** digits
    a = F.abs(n) * F.lit(2 * scale) + F.abs(m)
    b = F.abs(m) * F.lit(2)
    whole = ((a - a % b) / b).cast("decimal(38,0)")
    value = (whole / F.lit(scale)).cast("double")
    negative = ((n < 0) & (m > 0)) | ((n > 0) & (m < 0))
    return F.when(m == 0, F.lit(None).cast("double")).when(
        negative, -value).otherwise(value)


def round_dec(c: str | Column, digits: int) -> Column:
    """An exact decimal rounded half away from zero, as a double."""
    return round_ratio(c, F.lit(1), digits)


# ---------------------------------------------------------------------------
# DuckDB twins, producing SQL text for the reference queries.

def duck_dec(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,6))"


def duck_dec_product(a: str, b: str) -> str:
    return f"(CAST({a} AS DECIMAL(18,6)) * CAST({b} AS DECIMAL(18,6)))"


def duck_round_ratio(num: str, den: str, digits: int) -> str:
    """SQL for ``num / den`` rounded half away from zero, exactly."""
    n = f"CAST(CAST({num} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    m = f"CAST(CAST({den} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    scale = 10 ** digits
    whole = f"((2 * abs({n}) * {scale} + abs({m})) // (2 * abs({m})))"
    value = f"(CAST({whole} AS DOUBLE) / {scale})"
    return (f"(CASE WHEN {m} = 0 THEN NULL "
            f"WHEN ({n} < 0 AND {m} > 0) OR ({n} > 0 AND {m} < 0) THEN -{value} "
            f"ELSE {value} END)")


def duck_round_dec(expr: str, digits: int) -> str:
    return duck_round_ratio(expr, "1", digits)


def duck_utc(expr: str) -> str:
    """A TIMESTAMPTZ as a naive UTC timestamp, or a naive UTC timestamp back
    to TIMESTAMPTZ: DuckDB's ``timezone`` converts in both directions."""
    return f"timezone('UTC', {expr})"
