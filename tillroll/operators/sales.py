"""Silver and gold sales aggregates over the latest sale lines.

Revenue everywhere is net price times quantity: the net price of a line is
a unit price. Sums skip NULLs, and a sum over no value is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_value


def purchases(latest: DataFrame) -> DataFrame:
    """One row per store, customer (NULL for anonymous) and product, from
    which both silver tables follow without another pass over the lines."""
    return latest.groupBy("store_id", "customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity_kg").alias("total_kg"),
        F.sum(line_value("net_price", "quantity_kg")).alias("revenue"),
    )


def customer_products_of(bought: DataFrame) -> DataFrame:
    """:func:`customer_products` from :func:`purchases`."""
    return bought.where(F.col("customer_id").isNotNull()).drop("revenue")


def store_products_of(bought: DataFrame) -> DataFrame:
    """:func:`store_products` from :func:`purchases`, where a customer has one row."""
    return bought.groupBy("store_id", "product_id").agg(
        F.sum("line_count").alias("line_count"),
        F.count("customer_id").alias("distinct_customers"),
        F.sum("total_kg").alias("total_kg"),
        F.sum("revenue").alias("revenue"),
    )


def customer_products(latest: DataFrame) -> DataFrame:
    """Per store, identified customer and product: purchase lines and kg.

    Anonymous lines (NULL customer) are left out; ids compare as exact text.
    """
    return (
        latest.where(F.col("customer_id").isNotNull())
        .groupBy("store_id", "customer_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity_kg").alias("total_kg"),
        )
    )


def store_products(latest: DataFrame) -> DataFrame:
    """Per store and product: lines, exact distinct buyers, kg and revenue.

    Anonymous lines count in everything but ``distinct_customers``.
    """
    return latest.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.sum("quantity_kg").alias("total_kg"),
        F.sum(line_value("net_price", "quantity_kg")).alias("revenue"),
    )


def product_names(products: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name) pairs of the catalogue."""
    return products.select("product_id", "product_name").distinct()


def product_metrics(store_products_df: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, kg and revenue of every sold product summed over stores, with
    its catalogue name (one row per distinct name; NULL if uncatalogued).

    The sum runs before the join, so the join sees one row per product
    rather than one per store and product.
    """
    totals = store_products_df.groupBy("product_id").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("total_kg").alias("total_kg"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.join(product_names(products), "product_id", "left").select(
        "product_id", "line_count", "total_kg", "revenue", "product_name"
    )
