"""Deliveries load once, stopped runs go on, and refreshes equal rebuilds.
All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tillroll.plans import refresh
from tillroll.sources import feeds, lake

DAY = dt.date(2024, 5, 1)


def line(store, customer, sale, product, quantity=1.0, day=DAY, processed=DAY):
    return (store, customer, "PF", "F", sale, product, 2.0, 0.0, 2.0, quantity, day, processed)


def sales_of(spark, *lines):
    return spark.createDataFrame(lines, feeds.SALES_SCHEMA)


@pytest.fixture
def raw(spark, scratch):
    """Feeds with two categories of products; sales come as deliveries."""
    tables = {
        "category_feed": ([(1, "FOOD", None), (2, "HOME", None)], "category_id long, category_name string, parent_category_id double"),
        "customer_feed": ([(1, "PF", "ANN", "F", None)], "customer_id long, customer_type string, customer_name string, customer_sex string, birth_date timestamp"),
        "product_feed": (
            [(str(p), str(1 + p % 2), f"['{1 + p % 2}']", f"P{p}", "UN", None) for p in range(6)],
            "product_id string, category_id string, category_ids string, product_name string, unit string, barcode string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


SILVER_AND_GOLD = refresh.STEPS[refresh.STEPS.index("latest_sales") :]


def assert_equal_lakes(spark, one, other):
    for table in ["sales", *SILVER_AND_GOLD]:
        assert_same_rows(rows_of(refresh.Lake(one).read(spark, table)), rows_of(refresh.Lake(other).read(spark, table)))


FIRST = [line("001", "1", "a", "0"), line("001", "2", "b", "2"), line("002", "1", "c", "1"), line("001", None, "d", "4")]
SECOND = [line("001", "2", "b", "2", 5.0, DAY + dt.timedelta(1), DAY + dt.timedelta(1)), line("001", "1", "e", "2"), line("001", "1", "e", "4"), line(None, "3", "f", "3")]


def test_each_delivery_counts_once(spark, raw, scratch):
    first, second = sales_of(spark, *FIRST), sales_of(spark, *SECOND)
    root = f"{scratch}/lake"
    totals = refresh.run_layered_refresh(spark, raw, root, {"monday": first})
    assert (totals[0].appended, totals[0].rows, totals[0].sums) == (True, 4, {"net_price": 8.0})
    refresh.run_layered_refresh(spark, raw, root, {"tuesday": second})
    again = refresh.run_layered_refresh(spark, raw, root, {"tuesday": second, "monday": first})
    assert [(t.appended, t.rows) for t in again] == [(False, 4), (False, 4)]
    assert refresh.Lake(root).read(spark, "sales").count() == 8
    refresh.run_layered_refresh(spark, raw, root, {"monday-copy": first})
    assert refresh.Lake(root).read(spark, "sales").count() == 12


@pytest.mark.parametrize("stop", SILVER_AND_GOLD)
def test_stopped_run_goes_on(spark, raw, scratch, stop, monkeypatch):
    deliveries = {"1": sales_of(spark, *FIRST), "2": sales_of(spark, *SECOND)}
    root = f"{scratch}/lake"

    def fail(*_):
        raise InterruptedError(stop)

    with monkeypatch.context() as broken:
        broken.setattr(refresh, f"refresh_{stop}", fail)
        with pytest.raises(InterruptedError):
            refresh.run_layered_refresh(spark, raw, root, deliveries)
    refresh.run_layered_refresh(spark, raw, root, deliveries)
    refresh.run_layered_refresh(spark, raw, f"{scratch}/clean", deliveries)
    assert_equal_lakes(spark, root, f"{scratch}/clean")


def test_partly_written_delivery_is_not_read(spark, scratch):
    path, rows = f"{scratch}/sales", sales_of(spark, *FIRST)
    lake.append_batch(rows, path, "1", refresh.SALES_PARTITIONS)
    lake.append_batch(rows, path, "2", refresh.SALES_PARTITIONS)
    os.rename(f"{path}/batch=2/_SUCCESS", f"{scratch}/marker")
    assert lake.read_batches(spark, path, feeds.SALES_SCHEMA).count() == 4
    assert lake.append_batch(rows, path, "2", refresh.SALES_PARTITIONS)
    assert lake.read_batches(spark, path, feeds.SALES_SCHEMA).count() == 8


def test_compute_only_run_computes_every_column(spark):
    rows = spark.range(5).withColumn("bad", F.raise_error(F.lit("computed")).cast("int"))
    assert rows.count() == 5
    with pytest.raises(PySparkException, match="computed"):
        refresh.computed_rows(rows)


def test_streams_have_names_of_their_own(spark, scratch):
    one, other = (lake.stream_name(spark, f"{scratch}/{c}") for c in "ab")
    assert one != other and one == lake.stream_name(spark, f"{scratch}/a")


def files_below(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_hot_folder_is_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(lake, "TASK_ROWS", 100)
    rows = [line("001", str(i), str(i), "1") for i in range(1000)] + [line("001", "1", "x", "1", day=None)]
    totals = refresh.append_sales(sales_of(spark, *rows), refresh.Lake(scratch), "monday", ["net_price", "quantity_kg"])
    assert (totals.rows, totals.sums) == (1001, {"net_price": 2002.0, "quantity_kg": 1001.0})
    hot = files_below(f"{scratch}/bronze/sales/batch=monday/purchase_date={DAY}")
    assert len(hot) > 3
    assert refresh.append_sales(sales_of(spark, *rows), refresh.Lake(scratch), "monday").rows == 1001


def test_backfill_leaves_other_dates_alone(spark, scratch):
    lk, later = refresh.Lake(scratch), DAY + dt.timedelta(1)
    old = sales_of(spark, *FIRST, line("001", "1", "x", "1", processed=later), line("009", "1", "y", "1", processed=None))
    for name in "12":
        refresh.append_sales(old, lk, name)
    before = files_below(f"{scratch}/bronze/sales")
    new = sales_of(spark, line("001", "1", "z", "1"))
    dates = F.col("processing_date") == F.lit(DAY)
    assert lake.replace_in_batches(new, lk.path("sales"), "again", refresh.SALES_PARTITIONS, dates)
    assert sorted(r.sale_id for r in lk.read(spark, "sales").collect()) == ["x", "x", "y", "y", "z"]
    after = files_below(f"{scratch}/bronze/sales")
    untouched = {f: t for f, t in before.items() if f"processing_date={DAY}" not in f}
    assert len(untouched) == 4 and untouched.items() <= after.items()
    assert not lake.replace_in_batches(new, lk.path("sales"), "again", refresh.SALES_PARTITIONS, dates)


def test_partitions_are_emptied_without_a_write_each(spark, scratch, monkeypatch):
    path, rows = f"{scratch}/sales", sales_of(spark, *FIRST)
    lake.append_batch(rows, path, "1", refresh.SALES_PARTITIONS)
    before = files_below(path)
    places = [tuple(r) for r in rows.select(*refresh.SALES_PARTITIONS).distinct().collect()]

    def fail(*_, **__):
        raise AssertionError("a Spark write for one partition")

    with monkeypatch.context() as watched:
        watched.setattr(type(rows.write), "parquet", fail)
        lake._empty_partitions(spark, f"{path}/batch=1", refresh.SALES_PARTITIONS, rows.drop(*refresh.SALES_PARTITIONS).schema, places)
    assert files_below(path).keys() == before.keys()
    assert lake.read_batches(spark, path, feeds.SALES_SCHEMA).count() == 0
