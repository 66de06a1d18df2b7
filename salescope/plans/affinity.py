"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_PRODUCTS = 1_000


def product_affinity(df: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products with common customers, and how much more often than chance they share them.

    A customer's products are dealt into blocks of about ``block_products`` and
    paired block by block, so the pairs of a customer who buys everything are
    made by many tasks. ``lift`` is 1 for products that are bought independently.
    """
    bought = df.select("customer_id", "product_id").distinct()
    blocks = bought.groupBy("customer_id").agg(F.ceil(F.count("*") / block_products).cast("int").alias("blocks"))
    dealt = bought.join(blocks, "customer_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("customer_id", F.col("product_id").alias("product_a"), F.col("own").alias("block_a"), others.alias("block_b"))
    right = dealt.select("customer_id", F.col("product_id").alias("product_b"), others.alias("block_a"), F.col("own").alias("block_b"))
    pairs = left.join(right, ["customer_id", "block_a", "block_b"]).where("product_a < product_b")
    both = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("customers_both"))
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    everyone = bought.agg(F.count_distinct("customer_id").alias("everyone"))
    counted = (
        both.join(buyers.select(F.col("product_id").alias("product_a"), F.col("n").alias("customers_a")), "product_a")
        .join(buyers.select(F.col("product_id").alias("product_b"), F.col("n").alias("customers_b")), "product_b")
        .join(F.broadcast(everyone))
    )
    lift = (F.col("customers_both").cast("double") * F.col("everyone")) / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return counted.select("product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))
