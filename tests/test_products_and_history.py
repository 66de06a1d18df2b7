"""Product pairs, earlier sales and reasons of revenue changes, on made-up sales."""

import datetime as dt

from salescope.plans.affinity import product_affinity
from salescope.plans.drivers import revenue_change_drivers
from salescope.plans.features import sales_history_features


def test_pairs_are_the_same_in_any_blocks(spark):
    """One customer buys everything, two buy a little, one a single product twice."""
    rows = [("all", f"P{i:02}") for i in range(30)] + [("b", "P01"), ("b", "P02"), ("c", "P02"), ("c", "P03"), ("d", "P09"), ("d", "P09")]
    sales = spark.createDataFrame(rows, "customer_id string, product_id string")
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in product_affinity(sales, block_products=4).collect()}
    assert len(found) == 30 * 29 // 2
    assert found["P01", "P02"] == (2, 2, 3, 2 * 4 / 6) and found["P00", "P09"] == (1, 1, 2, 1 * 4 / 2)
    assert found == {(r.product_a, r.product_b): tuple(r)[2:] for r in product_affinity(sales).collect()}
    assert product_affinity(sales.limit(0)).count() == 0


def test_only_earlier_days_count(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [("1", "a", "P", day(1), "Returned"), ("2", "a", "Q", day(1), "Completed"), ("3", "a", "P", day(5), "Returned"), ("4", "b", "P", day(6), "Completed")]
    sales = spark.createDataFrame(rows, "transaction_id string, customer_id string, product_id string, order_date date, order_status string")
    found = {r.transaction_id: tuple(r)[4:] for r in sales_history_features(sales).collect()}
    assert found == {"1": (True, 0, 0, 0, 0, None), "2": (False, 0, 0, 0, 0, None), "3": (True, 2, 1, 1, 1, 4), "4": (False, 0, 0, 2, 2, None)}


def test_effects_add_up_to_the_change(spark):
    """A product that sells fewer units at a higher price, a new one, a dropped one, and a month without a year before."""
    rows = [
        ("home", "P", dt.date(2023, 3, 2), 3, 10.0), ("home", "P", dt.date(2024, 3, 9), 2, 8.0), ("home", "new", dt.date(2024, 3, 1), 1, 5.0),
        ("home", "old", dt.date(2023, 3, 1), 1, 7.0), ("toys", "T", dt.date(2023, 3, 1), 1, 1e20), ("home", "P", dt.date(2024, 4, 1), 1, 4.0)]
    sales = spark.createDataFrame(rows, "category string, product_id string, order_date date, quantity int, revenue double")
    found = sorted(tuple(r) for r in revenue_change_drivers(sales).collect())
    assert found == [("2024-03", "home", 13.0, 17.0, -3.33, 1.33, 5.0, -7.0), ("2024-03", "toys", 0.0, 1e20, 0.0, 0.0, 0.0, -1e20)]
