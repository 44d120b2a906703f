"""Versions of catalogue entries. All rows are made up for the tests."""

import datetime as dt

import pytest

from tests.compare import assert_same_rows, rows_of
from tillroll.operators.history import valid_on
from tillroll.plans import mart
from tillroll.plans.refresh import Lake

COLUMNS = "product_id string, category_id string, product_name string, unit string"
JANUARY = [("1", "a", "TEA", None), ("2", "a", "OIL", "L"), ("3", None, None, None), (None, "b", "NO ID", "KG")]
FEBRUARY = [("1", "a", "TEA", "KG"), ("3", None, None, None), (None, "b", "NO ID", "KG"), ("4", "a", "SALT", "KG")]


def test_versions_follow_snapshots(spark, scratch):
    lk, loads = Lake(scratch), {"2024-01-01": JANUARY, "2024-02-01": FEBRUARY, "2024-03-01": JANUARY}
    for date, rows in loads.items():
        for _ in range(2):
            mart.load_catalogue_snapshot(spark, lk, spark.createDataFrame(rows, COLUMNS), date)
    found = mart.read_catalogue_history(spark, lk)
    day = lambda month: dt.date(2024, month, 1)
    assert_same_rows(rows_of(found.where("product_id IN ('1', '2', '4')")), [
        ("1", day(1), day(2), "a", "TEA", None), ("1", day(2), day(3), "a", "TEA", "KG"), ("1", day(3), None, "a", "TEA", None),
        ("2", day(1), day(2), "a", "OIL", "L"), ("2", day(3), None, "a", "OIL", "L"), ("4", day(2), day(3), "a", "SALT", "KG"),
    ])
    for date, rows in loads.items():
        assert_same_rows(rows_of(valid_on(found, date).select("product_id", *mart.CATALOGUE_FACTS)), rows)
    with pytest.raises(ValueError, match="too late"):
        mart.load_catalogue_snapshot(spark, lk, spark.createDataFrame(JANUARY, COLUMNS), "2024-02-15")
