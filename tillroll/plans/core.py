"""The layered jobs as single lazy plans over the raw feeds.

Each function takes a session and the folder holding the raw feeds and
returns the DataFrame that the job of the same name produces. Nothing is
executed here; the caller decides whether to write, collect or time it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, dedupe, recommend, sales
from tillroll.sources import feeds
from tillroll.sources.workspace import materialize


def bronze_categories(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed category tree, one row per feed row."""
    return cleaning.clean_categories(feeds.read_category_feed(spark, raw_root))


def bronze_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed customer register, one row per feed row."""
    return cleaning.clean_customers(feeds.read_customer_feed(spark, raw_root))


def bronze_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed product catalogue with the category path parsed."""
    return cleaning.clean_products(feeds.read_product_feed(spark, raw_root))


def bronze_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed sale lines of the landed feed, one row per feed row."""
    return cleaning.clean_sales(feeds.read_sale_feed(spark, raw_root))


def latest_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    """Latest version of every sale line."""
    return dedupe.latest_versions(bronze_sales(spark, raw_root))


def customer_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lines and kg per store, identified customer and product."""
    return sales.customer_products(latest_sales(spark, raw_root))


def store_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lines, distinct buyers, kg and revenue per store and product."""
    return sales.store_products(latest_sales(spark, raw_root))


def product_metrics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lines, kg and revenue per sold product with its catalogue name."""
    return sales.product_metrics(store_products(spark, raw_root), bronze_products(spark, raw_root))


def product_categories(spark: SparkSession, raw_root: str) -> DataFrame:
    return recommend.product_categories(bronze_products(spark, raw_root))


def category_affinity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lines and kg per store, customer and category."""
    return recommend.category_affinity(
        customer_products(spark, raw_root), product_categories(spark, raw_root)
    )


def top_categories(spark: SparkSession, raw_root: str) -> DataFrame:
    """Five favourite categories per store and customer."""
    return recommend.top_categories(category_affinity(spark, raw_root))


def bestsellers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Ten best-selling products per store and category."""
    return recommend.bestsellers(store_products(spark, raw_root), product_categories(spark, raw_root))


def silver_inputs(spark: SparkSession, raw_root: str) -> tuple[DataFrame, DataFrame]:
    """Customer-products and store-products from one pass over latest sales."""
    return silver_of(latest_sales(spark, raw_root))


def silver_of(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customer-products and store-products of latest sales; only what each
    customer bought is stored, not the lines."""
    bought = materialize(sales.purchases(latest))
    return sales.customer_products_of(bought), sales.store_products_of(bought)


def candidate_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every product the recommender considers, with pos and category rank."""
    history, per_store = silver_inputs(spark, raw_root)
    categories = product_categories(spark, raw_root)
    return recommend.candidate_products(
        recommend.top_categories(recommend.category_affinity(history, categories)),
        recommend.bestsellers(per_store, categories),
        history,
    )


def recommendations(spark: SparkSession, raw_root: str) -> DataFrame:
    """Up to five never-bought products per store and customer."""
    history, per_store = silver_inputs(spark, raw_root)
    return recommend.recommend(history, per_store, bronze_products(spark, raw_root))
