"""Schemas of the sales tables and the rule set that cleaning applies.

The rule set is a frozen dataclass so that callers can tighten or relax a
threshold without touching the pipeline code; its defaults are the rules of
the sales dashboard.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 21 source columns of a landed sales record, in file order.
SOURCE_FIELDS = [
    ("transaction_id", StringType()),
    ("order_date", StringType()),
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("customer_segment", StringType()),
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("region", StringType()),
    ("state", StringType()),
    ("city", StringType()),
    ("sales_channel", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", DoubleType()),
    ("discount", DoubleType()),
    ("revenue", DoubleType()),
    ("cost", DoubleType()),
    ("profit", DoubleType()),
    ("payment_method", StringType()),
    ("order_status", StringType()),
]
SOURCE_COLUMNS = [name for name, _ in SOURCE_FIELDS]

SALES_SCHEMA = StructType([StructField(n, t, True) for n, t in SOURCE_FIELDS])

# Landed rows also carry their landing file and arrival time.
LANDED_SALES_SCHEMA = StructType(
    SALES_SCHEMA.fields
    + [StructField("source_file", StringType(), True), StructField("ingested_at", TimestampType(), True)]
)

# Text columns that are trimmed and blank-to-null normalised before anything else.
TEXT_COLUMNS = [
    "transaction_id", "customer_id", "customer_name", "customer_segment", "product_id", "product_name",
    "category", "sub_category", "region", "state", "city", "sales_channel", "payment_method", "order_status",
]

# Columns of clean sales, in order: the 21 source columns, then the derived ones.
CLEAN_FIELDS = [
    ("transaction_id", StringType()),
    ("order_date", DateType()),
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("customer_segment", StringType()),
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("region", StringType()),
    ("state", StringType()),
    ("city", StringType()),
    ("sales_channel", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", DoubleType()),
    ("discount", DoubleType()),
    ("revenue", DoubleType()),
    ("cost", DoubleType()),
    ("profit", DoubleType()),
    ("payment_method", StringType()),
    ("order_status", StringType()),
    ("revenue_is_valid", BooleanType()),
    ("cost_is_valid", BooleanType()),
    ("discount_amount", DoubleType()),
    ("profit_margin", DoubleType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("year_month", StringType()),
]
CLEAN_COLUMNS = [name for name, _ in CLEAN_FIELDS]

# Order ledger feed, in file order.
LEDGER_FIELDS = [
    ("order_id", StringType()),
    ("order_date", StringType()),
    ("region", StringType()),
    ("category", StringType()),
    ("product", StringType()),
    ("customer", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", DoubleType()),
    ("unit_cost", DoubleType()),
    ("discount", DoubleType()),
]
LEDGER_COLUMNS = [name for name, _ in LEDGER_FIELDS]
LEDGER_SCHEMA = StructType([StructField(n, t, True) for n, t in LEDGER_FIELDS])


@dataclass(frozen=True)
class CleaningRules:
    """Domains, defaults and thresholds applied by the cleaning pipeline."""

    # Accepted customer segments, sales channels and order statuses (after title case).
    segments: tuple[str, ...] = ("Consumer", "Corporate", "Small Business", "Enterprise")
    channels: tuple[str, ...] = ("Online", "Retail Store", "Marketplace", "Distributor")
    statuses: tuple[str, ...] = ("Completed", "Returned", "Cancelled")
    # Defaults for blank descriptive fields.
    default_customer_name: str = "Unknown Customer"
    default_city: str = "Unknown"
    default_payment_method: str = "Unknown"
    # Payment methods written in upper case rather than title case.
    upper_case_payments: tuple[str, ...] = ("UPI",)
    # Largest accepted discount fraction, source revenue tolerance and cost ceiling.
    max_discount: str = "0.75"
    revenue_tolerance: str = "0.02"
    cost_ceiling_ratio: str = "1.25"
    # Fields a row must carry to be kept.
    required_fields: tuple[str, ...] = field(
        default=("transaction_id", "order_date", "customer_id", "product_id", "category", "region")
    )


DEFAULT_RULES = CleaningRules()
