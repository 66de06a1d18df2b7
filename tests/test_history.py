"""Transaction versions, restated revenue and rejects by file, on made-up rows and by their laws."""

import datetime as dt
from salescope.operators.history import revenue_restatements, transaction_versions
from salescope.schema import LANDED_SALES_SCHEMA


def landed(number, when, quantity=1, date="2024-01-05", revenue=None, file="f1"):
    return (number, date, "C", "Ann", "Consumer", "P", "Lamp", "home", "x", "East", "s", "c", "Online", quantity, 10.0, 0.0, revenue, 1.0, 1.0, "upi", "Completed", file, when)


def at(month, day=1, hour=0):
    return dt.datetime(2024, month, day, hour)


def test_versions_open_where_contents_change(spark):
    nan = float("nan")
    rows = [landed("A", at(1)), landed("A", at(1, 2)), landed("A", at(2), 2), landed("A", at(3), 1), landed("A", at(3), 5), landed("B", at(1), revenue=nan), landed("B", at(2), revenue=nan), landed(None, at(1))]
    found = transaction_versions(spark.createDataFrame(rows, LANDED_SALES_SCHEMA)).orderBy("transaction_id", "version").collect()
    assert [(r.transaction_id, r.version, r.quantity, r.valid_from, r.valid_to, r.changed_columns) for r in found] == [
        ("A", 1, 1, at(1), at(2), []), ("A", 2, 2, at(2), at(3), ["quantity"]), ("A", 3, 1, at(3), None, ["quantity"]), ("B", 1, 1, at(1), None, [])]


def test_restatements_by_hand(spark):
    """A correction, a move to another month, a failed copy, and two spellings of one ID."""
    rows = [
        landed("A", at(1)), landed("B", at(1)), landed("A", at(2), 3), landed("B", at(3), date="2023-12-31"), landed("A", at(4), 0), landed("A", at(4, 2), 8),
        landed(" A", at(2)), landed("C", at(3), -1), landed("B", at(5), 0)]
    found = [tuple(r) for r in revenue_restatements(spark.createDataFrame(rows, LANDED_SALES_SCHEMA)).collect()]
    assert found == [
        ("2023-12", "2024-03", 10.0, 1, 10.0), ("2023-12", "2024-04", 10.0, 1, 0.0), ("2023-12", "2024-05", 0.0, 0, -10.0),
        ("2024-01", "2024-01", 20.0, 2, 20.0), ("2024-01", "2024-02", 50.0, 2, 30.0), ("2024-01", "2024-03", 40.0, 1, -10.0), ("2024-01", "2024-04", 90.0, 1, 50.0), ("2024-01", "2024-05", 90.0, 1, 0.0)]
