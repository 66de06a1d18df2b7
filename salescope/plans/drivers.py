"""Why revenue differs from a year earlier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.numeric import WIDE_INT, exact_ratio
from salescope.operators.measures import money_sum, units


def _scaled(cents: Column, units_before: Column, change: Column) -> Column:
    """``cents * change / units_before``, rounded half away from zero.

    The amount is divided first and only its remainder multiplied, so that no
    product outgrows a DECIMAL.
    """
    rest = cents % units_before
    return ((cents - rest) / units_before).cast(WIDE_INT) * change + exact_ratio(rest * change, units_before, 0, 0)


def revenue_change_drivers(df: DataFrame) -> DataFrame:
    """Each category's monthly revenue against the same month a year earlier, split into four effects.

    A product sold in both months changes revenue by its units (at the earlier
    revenue per unit) and, for the rest, by its price after discount; others are new or
    dropped. Months without sales a year earlier are left out. The effects add
    up to the whole change, to the cent.
    """
    month = F.trunc("order_date", "month")
    sold = df.groupBy(month.alias("month"), "category", "product_id").agg(
        (money_sum("revenue") * F.lit(100)).cast(WIDE_INT).alias("cents"), units().cast("decimal(19,0)").alias("units"))
    months = df.select(month.alias("month")).distinct()
    compared = months.join(months.select(F.add_months("month", 12).alias("month")), "month", "left_semi")
    # A month's sales count as its own and as the year-earlier sales of the month twelve later.
    sides = F.array(
        F.struct("month", F.struct("cents", "units").alias("now"), F.lit(None).cast("struct<cents:decimal(38,0),units:decimal(19,0)>").alias("was")),
        F.struct(F.add_months("month", 12).alias("month"), F.lit(None).cast("struct<cents:decimal(38,0),units:decimal(19,0)>").alias("now"), F.struct("cents", "units").alias("was")))
    products = sold.select("category", "product_id", F.inline(sides)).join(compared, "month", "left_semi").groupBy("month", "category", "product_id").agg(
        F.max("now").alias("now"), F.max("was").alias("was"))
    now, was = F.col("now.cents"), F.col("was.cents")
    volume = _scaled(was, F.col("was.units"), F.col("now.units") - F.col("was.units"))
    total = lambda c: (F.coalesce(F.sum(c), F.lit(0).cast(WIDE_INT)) * F.lit("0.01").cast("decimal(3,2)")).cast("double")
    split = products.select("month", "category", now.alias("now"), was.alias("was"), volume.alias("volume"))
    return split.groupBy("month", "category").agg(
        total("now").alias("revenue"), total("was").alias("prior_revenue"), total("volume").alias("volume_effect"),
        total(F.col("now") - F.col("was") - F.col("volume")).alias("price_effect"),
        total(F.when(F.col("was").isNull(), F.col("now"))).alias("new_products"), total(F.when(F.col("now").isNull(), -F.col("was"))).alias("dropped_products"),
    ).select(F.date_format("month", "yyyy-MM").alias("year_month"), "category", "revenue", "prior_revenue", "volume_effect", "price_effect", "new_products", "dropped_products")
