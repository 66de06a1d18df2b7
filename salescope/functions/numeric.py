"""Exact money arithmetic.

Money is carried as DECIMAL so that sums are exact to the cent on any number
of rows, and ratios are rounded half-up from their exact value: both sides of
a ratio are scaled to whole numbers and divided with integer arithmetic, so no
intermediate rounding can move a value across a half-cent boundary. Values
become DOUBLE only in the final projection of a query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

# Decimal types of the money pipeline: input prices and costs, discount
# fractions, amounts rounded to cents, and money as the source sent it. Prices
# below 10**15 keep 15 decimals; from there on they are no
# sums of money, and sums over them would end the whole job.
PRICE = DecimalType(30, 15)
FRACTION = DecimalType(19, 18)
CENTS = DecimalType(28, 2)
SOURCE_MONEY = DecimalType(38, 8)
WIDE_INT = DecimalType(38, 0)
_LONG_AMOUNT = DecimalType(35, 10)


def as_price(c: Column) -> Column:
    """DOUBLE to DECIMAL(30,15); NaN, infinity and overflow become null."""
    return c.try_cast(PRICE)


def as_fraction(c: Column) -> Column:
    """DOUBLE fraction to DECIMAL(19,18); NaN, infinity and overflow become null."""
    return c.try_cast(FRACTION)


def round_cents(c: Column) -> Column:
    """Round a decimal half-up to cents."""
    return F.round(c, 2).cast(CENTS)


def exact_amount(quantity: Column, price: Column, share: Column) -> Column:
    """``quantity * price * share`` rounded half-up to cents, for a PRICE and a FRACTION (0 to 1).

    Such a product can have over 50 digits, and a DECIMAL has 38. So the price is
    cut at the decimal point and the share after nine digits, and the four products
    are added. Each is cut off, not rounded, after ten decimals, so that an
    amount just below half a cent is not rounded up twice.
    """
    count, units = quantity.cast("decimal(10,0)"), F.floor(price).cast("decimal(15,0)")
    coarse = F.floor(share, F.lit(9)).cast("decimal(10,9)")
    fine = ((share - coarse) * F.lit(10**9)).cast("decimal(9,9)")
    terms = []
    for value in (count * units, count * (price - units).cast("decimal(15,15)")):
        terms.append(F.floor(value * coarse, F.lit(10)).cast(_LONG_AMOUNT))
        terms.append((F.floor(value * fine, F.lit(1)).cast("decimal(28,1)") * F.lit("0.000000001").cast("decimal(9,9)")).cast(_LONG_AMOUNT))
    return F.round(terms[0] + terms[1] + terms[2] + terms[3], 2).try_cast(CENTS)


def whole_units(c: Column, per_one: int) -> Column:
    """A DOUBLE as a BIGINT number of units, ``per_one`` of which make 1; null unless it is just that and below 10**11.

    Such a number has 15 digits at most, so no other decimal gives the same DOUBLE.
    """
    units = F.rint(c * F.lit(float(per_one)))
    return F.when((F.abs(c) < F.lit(1e11)) & (units / F.lit(float(per_one)) == c), units.cast("bigint"))


def divided(num: Column, den: Column) -> Column:
    """``num / den`` for BIGINT numbers of at least 0 and above 0, rounded half-up."""
    return F.call_function("div", num * F.lit(2) + den, den * F.lit(2))


def _pow10(k: int) -> Column:
    return F.lit(str(10**k)).cast(DecimalType(min(38, k + 1), 0))


def exact_ratio(num: Column, den: Column, scale: int, num_scale: int, den_scale: int = 0) -> Column:
    """``num / den`` rounded half-up to ``scale`` places, as DECIMAL(38, scale).

    ``num`` and ``den`` are decimals (or integers) with at most ``num_scale``
    and ``den_scale`` fractional digits. The result is null when ``den`` is
    zero or null. Both operands are turned into whole numbers ``a`` and ``b``
    with ``a / b = 10**scale * num / den``; the rounded quotient is then
    ``(2|a| + |b|) div 2|b|``, computed with an exact remainder.
    """
    k = max(num_scale, scale + den_scale)
    a = (num * _pow10(k)).cast(WIDE_INT)
    b = (den * _pow10(k - scale)).cast(WIDE_INT)
    x = F.abs(a) * F.lit(2) + F.abs(b)
    y = F.abs(b) * F.lit(2)
    quotient = ((x - x % y) / y).cast(WIDE_INT)
    signed = F.when((a < 0) != (b < 0), -quotient).otherwise(quotient)
    value = (signed / _pow10(scale)).cast(DecimalType(38, scale))
    return F.when(b != 0, value)


def percent(num: Column, den: Column, scale: int = 2, num_scale: int = 0, den_scale: int = 0) -> Column:
    """``100 * num / den`` rounded half-up; null when ``den`` is zero."""
    return exact_ratio(num * F.lit(100), den, scale, num_scale, den_scale)


def finalize_metrics(df: DataFrame) -> DataFrame:
    """Round every DOUBLE column half-up to two places; NaN and infinities become 0, nulls stay null.

    For results computed in floating point elsewhere; the queries of this
    package already produce exact, rounded values.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
            c = F.when(c.isNull(), F.lit(None).cast("double")).when(
                finite, F.round(c.cast("decimal(38,10)"), 2).cast("double")
            ).otherwise(F.lit(0.0))
        out.append(c.alias(field.name))
    return df.select(*out)
