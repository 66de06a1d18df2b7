"""Daily merge: corrections replace, failed latest copies remove, re-applied days change nothing."""

import datetime as dt
import random

import pytest

from salescope.schema import LANDED_SALES_SCHEMA, SOURCE_COLUMNS
from salescope.streaming import merge

# A valid made-up sale; each landed row changes some fields of it.
BASE = {
    "transaction_id": "T1", "order_date": "2024-01-15", "customer_id": "U1", "customer_name": "Ada Lane",
    "customer_segment": "Consumer", "product_id": "P1", "product_name": "Desk Lamp", "category": "Electronics",
    "sub_category": "Lamps", "region": "South", "state": "Kestmark", "city": "Ashmouth", "sales_channel": "Online",
    "quantity": 2, "unit_price": 100.0, "discount": 0.10, "revenue": 180.0, "cost": 120.0, "profit": 60.0,
    "payment_method": "Credit Card", "order_status": "Completed",
}


def landed(spark, *rows):
    data = [tuple(dict(BASE, **change)[c] for c in SOURCE_COLUMNS) + ("f.csv", arrived) for change, arrived in rows]
    return spark.createDataFrame(data, LANDED_SALES_SCHEMA)


def state(spark, table):
    return sorted((r.transaction_id, r.quantity, r.order_status) for r in merge.current_table(spark, table).collect())


def test_merge_days(spark, scratch):
    table = f"{scratch}/clean"
    day1 = landed(spark, ({"transaction_id": "A"}, dt.datetime(2024, 1, 15, 1)),
                  ({"transaction_id": "B"}, dt.datetime(2024, 1, 15, 2)),
                  ({"transaction_id": "C", "quantity": 5}, dt.datetime(2024, 1, 15, 3)),
                  ({"transaction_id": "C", "quantity": 4}, dt.datetime(2024, 1, 15, 3)))
    merge.apply_days(spark, day1, table)
    assert state(spark, table) == [("A", 2, "Completed"), ("B", 2, "Completed"), ("C", 4, "Completed")]
    # Re-applying the same day changes nothing.
    assert merge.apply_days(spark, day1, table) == []
    assert state(spark, table) == [("A", 2, "Completed"), ("B", 2, "Completed"), ("C", 4, "Completed")]
    day2 = landed(spark, ({"transaction_id": "A", "order_status": "Returned"}, dt.datetime(2024, 1, 16, 1)),
                  ({"transaction_id": "B", "quantity": 0}, dt.datetime(2024, 1, 16, 2)),
                  ({"transaction_id": "D"}, dt.datetime(2024, 1, 16, 3)))
    merge.apply_days(spark, day1.unionByName(day2), table)
    assert state(spark, table) == [("A", 2, "Returned"), ("C", 4, "Completed"), ("D", 2, "Completed")]


def test_a_day_that_grew_is_merged_again(spark, scratch):
    table = f"{scratch}/clean"
    day1 = landed(spark, ({"transaction_id": "A"}, dt.datetime(2024, 1, 15, 1)))
    day2 = landed(spark, ({"transaction_id": "A", "quantity": 3}, dt.datetime(2024, 1, 16, 1)))
    first, second = dt.date(2024, 1, 15), dt.date(2024, 1, 16)
    assert merge.apply_days(spark, day1.unionByName(day2), table, days_per_job=1) == [first, second]
    more = landed(spark, ({"transaction_id": "B"}, dt.datetime(2024, 1, 15, 9)),
                  ({"transaction_id": "A", "quantity": 7}, dt.datetime(2024, 1, 15, 9)))
    assert merge.apply_days(spark, day1.unionByName(day2).unionByName(more), table) == [first]
    assert state(spark, table) == [("A", 3, "Completed"), ("B", 2, "Completed")]


def test_no_landed_days(spark, scratch):
    assert merge.apply_days(spark, landed(spark), f"{scratch}/clean") == []
    assert state(spark, f"{scratch}/clean") == []


def test_a_restart_resumes_after_the_last_committed_day(spark, scratch, monkeypatch):
    table = f"{scratch}/clean"
    days = [dt.datetime(2024, 1, d, 5) for d in (15, 16, 17)]
    rows = landed(spark, *[({"transaction_id": "A", "quantity": n + 2}, day) for n, day in enumerate(days)])
    commit, calls = merge._commit, []

    def stop_at_the_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        commit(*args)

    monkeypatch.setattr(merge, "_commit", stop_at_the_second)
    with pytest.raises(RuntimeError, match="stopped"):
        merge.apply_days(spark, rows, table)
    assert state(spark, table) == [("A", 2, "Completed")]
    monkeypatch.setattr(merge, "_commit", commit)
    assert merge.apply_days(spark, rows, table) == [day.date() for day in days[1:]]
    assert state(spark, table) == [("A", 4, "Completed")]


def test_blocks_cover_all_commits_once():
    for n in range(200):
        found = merge.blocks(n, 3)
        assert [i for first, last in found for i in range(first, last + 1)] == list(range(n))
        # At most two blocks of each length remain unmerged.
        lengths = [last - first + 1 for first, last in found]
        assert all(lengths.count(size) <= 2 for size in lengths if size < max(lengths))


def test_merged_commits_read_like_the_last_copy_of_each_sale(spark, scratch):
    table, rng, expected, rows = f"{scratch}/clean", random.Random(4), {}, []
    for n in range(14):
        day = dt.datetime(2024, 2, n + 1, 3)
        for name in rng.sample("ABCDEFGH", 3):
            # A quantity of 0 is invalid, so it removes the sale.
            quantity = rng.choice((0, 2, 3, 4))
            rows.append(({"transaction_id": name, "quantity": quantity}, day))
            expected[name] = quantity
        if n in (3, 4, 10, 13):
            merge.apply_days(spark, landed(spark, *rows), table, fanout=2)
            assert state(spark, table) == sorted((k, q, "Completed") for k, q in expected.items() if q)
    # 14 commits are read as 8 + 4 + 2.
    assert [(c.first, c.last) for c in merge.widest(merge.read_commits(spark, table))] == [(0, 7), (8, 11), (12, 13)]
    # A first day that grows later still counts as the first day.
    late = landed(spark, *rows, *[({"transaction_id": k, "quantity": 9}, dt.datetime(2024, 2, 1, 4)) for k in ("Z", rows[-1][0]["transaction_id"])])
    assert merge.apply_days(spark, late, table, fanout=2) == [dt.date(2024, 2, 1)]
    expected["Z"] = 9
    assert state(spark, table) == sorted((k, q, "Completed") for k, q in expected.items() if q)
