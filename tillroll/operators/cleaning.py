"""Bronze typing of the four raw feeds.

Each function keeps one output row per input row: nothing is dropped,
trimmed, merged or deduplicated, so bronze is a faithful typed copy of what
was received and every later correction can be traced back to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import canonical_id, parse_iso_date, parse_list_text, utc_date
from tillroll.sources.feeds import SALE_COLUMNS, SALE_DATE_COLUMNS, SALE_NUMBER_COLUMNS


def _calendar_date(df: DataFrame, name: str) -> Column:
    """A date from a timestamp (its UTC day), a date, or ``yyyy-MM-dd`` text."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return utc_date(name)
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        return F.to_date(F.col(name))
    return parse_iso_date(F.col(name).cast("string"))


def clean_categories(raw: DataFrame) -> DataFrame:
    """Category tree: ids as canonical text, the name exactly as received."""
    return raw.select(
        canonical_id("category_id").alias("category_id"),
        F.col("category_name").cast("string").alias("category_name"),
        canonical_id("parent_category_id").alias("parent_category_id"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customer register: id as canonical text, birth timestamp as its day."""
    return raw.select(
        canonical_id("customer_id").alias("customer_id"),
        F.col("customer_type").cast("string").alias("customer_type"),
        F.col("customer_name").cast("string").alias("customer_name"),
        F.col("customer_sex").cast("string").alias("customer_sex"),
        _calendar_date(raw, "birth_date").alias("birth_date"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Product catalogue: text kept exactly; the category path text parsed
    into an array."""
    return raw.select(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("category_id").cast("string").alias("category_id"),
        parse_list_text(F.col("category_ids").cast("string")).alias("category_ids"),
        F.col("product_name").cast("string").alias("product_name"),
        F.col("unit").cast("string").alias("unit"),
        F.col("barcode").cast("string").alias("barcode"),
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Sale lines: both dates parsed strictly, everything else unchanged."""
    cols = []
    for name in SALE_COLUMNS:
        if name in SALE_DATE_COLUMNS:
            cols.append(_calendar_date(raw, name).alias(name))
        elif name in SALE_NUMBER_COLUMNS:
            cols.append(F.col(name).cast("double").alias(name))
        else:
            cols.append(F.col(name).cast("string").alias(name))
    return raw.select(*cols)
