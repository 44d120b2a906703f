"""Wide tables for dashboards, and the catalogue as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import hierarchy, history, mart
from tillroll.plans import core, refresh
from tillroll.plans.refresh import GOLD, SILVER, Lake
from tillroll.sources import lake
from tillroll.sources.workspace import run_folder

#: What a version of a catalogue entry says.
CATALOGUE_FACTS = ["category_id", "product_name", "unit"]
CATALOGUE_HISTORY = "product_id string, valid_from date, valid_to date, category_id string, product_name string, unit string"


def refresh_sales_mart(spark: SparkSession, lk: Lake) -> DataFrame:
    """Write a new generation of the gold sales mart from bronze and silver; return the stored rows."""
    categories = lk.read(spark, "categories")
    wide = mart.sales_mart(
        lk.read(spark, "latest_sales"), lk.read(spark, "products"), categories, hierarchy.category_paths(categories), lk.read(spark, "customers")
    )
    path = lake.table_path(lk.root, GOLD, "sales_mart")
    return spark.read.parquet(lake.write_generation(wide, path, lake.generation_stamp()))


def sales_mart(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build the tables that the sales mart reads from the raw feeds, then the mart."""
    lk = Lake(run_folder(spark, "lake"))
    steps = ["categories", "customers", "products", "sales", "latest_sales"]
    refresh.run_layered_refresh(spark, raw_root, lk.root, {"sale_feed": core.bronze_sales(spark, raw_root)}, steps)
    return refresh_sales_mart(spark, lk)


def catalogue_history_path(lk: Lake) -> str:
    return lake.table_path(lk.root, SILVER, "catalogue_history")


def load_catalogue_snapshot(spark: SparkSession, lk: Lake, snapshot: DataFrame, date: str) -> None:
    """Bring the stored catalogue history up to date with the catalogue of ``date``.

    ``snapshot`` has one row per product. Each load writes a new generation, so readers
    keep a whole table and a load that stopped is simply made again. Snapshots come in
    the order of their dates; an earlier one than the newest loaded is refused."""
    path = catalogue_history_path(lk)
    newest = lake.newest_generation(spark, path)
    stored = spark.read.parquet(newest) if newest else spark.createDataFrame([], CATALOGUE_HISTORY)
    last = stored.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).cast("string")).first()[0]
    if last is not None and date < last:
        raise ValueError(f"the catalogue of {last} is already loaded, so that of {date} comes too late")
    lake.write_generation(history.with_snapshot(stored, snapshot, date, "product_id", CATALOGUE_FACTS), path, lake.generation_stamp())


def read_catalogue_history(spark: SparkSession, lk: Lake) -> DataFrame:
    return lake.read_newest_generation(spark, catalogue_history_path(lk))
