"""Named measures, each defined once and shared by every aggregate.

Sums of money are exact DECIMAL sums; distinct counts are exact. A measure is
a pair of an aggregate expression (``agg``) and, for ratios, a finishing
expression over the aggregated columns (``finish``), so group-wise ratios are
computed from exact totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.numeric import CENTS, exact_ratio, percent


def money(name: str) -> Column:
    """A clean DOUBLE money column as an exact DECIMAL(28,2)."""
    return F.col(name).cast(CENTS)


def money_sum(name: str) -> Column:
    return F.sum(money(name))


def orders() -> Column:
    return F.count_distinct("transaction_id")


def customers() -> Column:
    return F.count_distinct("customer_id")


def units() -> Column:
    return F.sum("quantity").cast("bigint")


def returned_rows() -> Column:
    return F.count_if(F.col("order_status") == "Returned")


def ratio(num: str, den: str, scale: int = 2, num_scale: int = 2, den_scale: int = 0) -> Column:
    return exact_ratio(F.col(num), F.col(den), scale, num_scale, den_scale).cast("double")


def pct(num: str, den: str, scale: int = 2, num_scale: int = 0, den_scale: int = 0) -> Column:
    return percent(F.col(num), F.col(den), scale, num_scale, den_scale).cast("double")


def dbl(name: str) -> Column:
    return F.col(name).cast("double").alias(name)
