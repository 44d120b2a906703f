"""Raw feeds as the ingest jobs receive them, and the typed table schemas.

A raw feed lives at ``<raw_root>/<name>.parquet`` (a file or a folder of
Parquet files). Readers return lazy DataFrames; column pruning and filter
pushdown reach the Parquet scan because nothing here projects eagerly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATEGORY_FEED = "category_feed"
CUSTOMER_FEED = "customer_feed"
PRODUCT_FEED = "product_feed"
SALE_FEED = "sale_feed"
SALE_CSV_LINES = "sale_csv_lines"

# The twelve fields of a sale line, in file order.
SALE_COLUMNS = [
    "store_id",
    "customer_id",
    "customer_type",
    "customer_sex",
    "sale_id",
    "product_id",
    "gross_price",
    "discount",
    "net_price",
    "quantity_kg",
    "purchase_date",
    "processing_date",
]
SALE_TEXT_COLUMNS = SALE_COLUMNS[:6]
SALE_NUMBER_COLUMNS = SALE_COLUMNS[6:10]
SALE_DATE_COLUMNS = SALE_COLUMNS[10:]
SALE_KEY = ["store_id", "sale_id", "product_id"]

# Bronze sales: the landed line with both dates typed.
SALES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SALE_TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in SALE_NUMBER_COLUMNS]
    + [T.StructField(c, T.DateType()) for c in SALE_DATE_COLUMNS]
)

CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("parent_category_id", T.StringType()),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_sex", T.StringType()),
        T.StructField("birth_date", T.DateType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("category_ids", T.ArrayType(T.StringType())),
        T.StructField("product_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("barcode", T.StringType()),
    ]
)


def feed_path(raw_root: str, name: str) -> str:
    return f"{raw_root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    """Read one raw feed as Parquet."""
    return spark.read.parquet(feed_path(raw_root, name))


def read_sale_feed(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_feed(spark, raw_root, SALE_FEED)


def read_product_feed(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_feed(spark, raw_root, PRODUCT_FEED)


def read_customer_feed(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_feed(spark, raw_root, CUSTOMER_FEED)


def read_category_feed(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_feed(spark, raw_root, CATEGORY_FEED)


def read_sale_csv_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_feed(spark, raw_root, SALE_CSV_LINES)
