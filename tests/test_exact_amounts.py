"""Amounts that need more digits than one DECIMAL multiplication has."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from salescope.functions.numeric import as_fraction, as_price, exact_amount
from salescope.operators.ledger import curate_ledger


def plain(quantity, price, share):
    with localcontext(prec=200):
        return (quantity * Decimal(repr(price)) * Decimal(repr(share))).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_amounts_equal_long_arithmetic(spark):
    rng = random.Random(11)
    rows = [(1, 1e14, 1.0), (10**9, 1.0000004, 1.0), (3, 0.335, 0.5), (2**31 - 1, 9.99e14, 0.9999999), (7, 1 / 3, 0.1), (1, 0.005, 1.0), (1, 0.00499999999, 1.0), (5, 12.0, 0.0)]
    rows += [(rng.randrange(1, 10 ** rng.randrange(1, 10)), rng.random() * 10 ** rng.randrange(-1, 14), rng.choice([rng.random(), 0.9, 0.25])) for _ in range(400)]
    table = spark.createDataFrame(rows, "quantity int, price double, share double")
    amounts = table.select("*", exact_amount(F.col("quantity"), as_price(F.col("price")), as_fraction(F.col("share"))).alias("amount")).collect()
    assert [(q, p, s, a) for q, p, s, a in amounts if a != plain(q, p, s)] == []


def sale(number, quantity, price, discount, revenue):
    """A made-up landed row whose cost fits any revenue."""
    return (f"T{number}", "2024-01-02", "C", "Ann", "Consumer", "P", "Lamp", "home", "x", "East", "s", "c", "Online", quantity, price, discount, revenue, 0.0, 0.0, "upi", "Completed")


def test_ledger_survives_a_quantity_in_words(spark):
    """A made-up line with a word for a number makes the whole column text."""
    columns = "order_id string, order_date string, region string, category string, product string, customer string, quantity string, unit_price double, unit_cost double, discount double"
    rows = [("O1", "2024-01-02", "E", "H", "p", "c", "three", 2.0, 1.0, 0.0), ("O2", "2024-01-02", "E", "H", "p", "c", "3", 2.0, 1.0, 0.0)]
    found = {r.order_id: (r.revenue, r.profit) for r in curate_ledger(spark.createDataFrame(rows, columns)).collect()}
    assert found == {"O1": (None, None), "O2": (6.0, 3.0)}
