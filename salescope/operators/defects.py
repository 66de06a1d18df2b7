"""Deliberate defects in a clean sales table, to exercise the cleaning rules at scale.

Rows are chosen by a seeded hash of the transaction ID, so the choice is
deterministic, needs no coordination between tasks and can be reproduced
outside Spark. The output has the 21 source columns of landed sales.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.schema import SOURCE_COLUMNS

_BUCKETS = 1_000_000


@dataclass(frozen=True)
class DefectRates:
    """Fraction of rows receiving each defect."""

    blank_descriptive: float = 0.001  # a blank customer name, city or payment method
    blank_discount: float = 0.001
    category_case: float = 0.0015  # lower, upper or title case of the category
    duplicates: float = 0.001  # exact copies appended


def _draw(seed: int, salt: str) -> Column:
    """A uniform bucket in [0, 1e6) from the transaction ID, the seed and a per-defect salt."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("transaction_id")), F.lit(_BUCKETS))


def _chosen(rate: float, seed: int, salt: str) -> Column:
    return _draw(seed, salt) < F.lit(int(round(rate * _BUCKETS)))


def inject_defects(clean: DataFrame, rates: DefectRates = DefectRates(), seed: int = 20250901) -> DataFrame:
    """Return ``clean`` as landed records with blanks, case changes and duplicates added."""
    blank = _chosen(rates.blank_descriptive, seed, "blank")
    field = F.pmod(_draw(seed, "field"), F.lit(3))
    case = F.pmod(_draw(seed, "case"), F.lit(3))
    category = F.col("category")
    recased = F.when(case == 0, F.lower(category)).when(case == 1, F.upper(category)).otherwise(F.initcap(category))
    replaced = {
        "order_date": F.date_format("order_date", "yyyy-MM-dd"),
        "discount": F.when(_chosen(rates.blank_discount, seed, "discount"), F.lit(None).cast("double")).otherwise(
            F.col("discount")
        ),
        "category": F.when(_chosen(rates.category_case, seed, "category"), recased).otherwise(category),
    }
    for i, name in enumerate(("customer_name", "city", "payment_method")):
        replaced[name] = F.when(blank & (field == i), F.lit("")).otherwise(F.col(name))
    dirty = clean.select(*[replaced.get(c, F.col(c)).alias(c) for c in SOURCE_COLUMNS])
    return dirty.unionByName(dirty.filter(_chosen(rates.duplicates, seed, "duplicate")))
