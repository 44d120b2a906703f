"""The wide sales table: each latest sale line with all that is known about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_value
from tillroll.operators.ranking import first_per_group


def _first_row(df: DataFrame, key: str, facts: list[str]) -> DataFrame:
    """One row per ``key``: the smallest in ``facts``, so repeats in a feed multiply nothing."""
    return first_per_group(df.where(F.col(key).isNotNull()), [key], [(c, "asc") for c in facts]).select(key, *facts)


def sales_mart(latest: DataFrame, products: DataFrame, categories: DataFrame, paths: DataFrame, register: DataFrame) -> DataFrame:
    """One row per latest sale line with its product, department and registered buyer.

    ``paths`` has the root of each category. What a line has no match for is NULL."""
    catalogue = _first_row(products, "product_id", ["category_id", "product_name", "unit"])
    names = categories.groupBy(F.col("category_id").alias("department_id")).agg(F.min("category_name").alias("department_name"))
    departments = paths.select("category_id", F.col("root_id").alias("department_id")).join(names, "department_id", "left")
    buyers = _first_row(register, "customer_id", ["customer_type", "customer_sex", "birth_date"])
    lines = latest.select("store_id", "sale_id", "product_id", "customer_id", "purchase_date", "quantity_kg", "net_price")
    lines = lines.withColumn("revenue", line_value("net_price", "quantity_kg"))
    whole = lines.join(catalogue.join(departments, "category_id", "left"), "product_id", "left").join(buyers, "customer_id", "left")
    return whole.select(
        "store_id", "sale_id", "product_id", "customer_id", "purchase_date", "quantity_kg", "net_price", "revenue",
        "product_name", "unit", "category_id", "department_id", "department_name", "customer_type", "customer_sex", "birth_date",
    )
