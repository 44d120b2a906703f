"""Category up-sell recommendations.

For every store and identified customer: take their five favourite
categories in that store, each category's ten best-selling products in that
store, drop what the customer already bought there, keep the first three
left per category, and interleave: every category's first choice, then every
second choice, and so on. The first five candidates form the list.

Everything is per store, including "already bought". The top-ten cut comes
before bought products are removed, so an eleventh product is never offered.

Scale notes. Bestsellers are bounded by stores x categories x 10 and join the
favourites on (store, category); adaptive execution broadcasts them when
their measured size allows and falls back to a shuffle join otherwise.
"Already bought" is kept as the ranks of a category's bestsellers, ten at most
for each favourite, so no customer's history is ever held in one row. The
final lists are collected from at most 5 x 3 candidates per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import ordered_values, top_k

CUSTOMER_KEY = ["store_id", "customer_id"]

FAVOURITE_ORDER = [("line_count", "desc"), ("total_kg", "desc"), ("category_id", "asc")]
BESTSELLER_ORDER = [
    ("distinct_customers", "desc"),
    ("line_count", "desc"),
    ("total_kg", "desc"),
    ("product_id", "asc"),
]


def product_categories(products: DataFrame) -> DataFrame:
    """Distinct (product_id, category_id) pairs of the catalogue."""
    return products.select("product_id", "category_id").distinct()


def purchase_history(customer_products_df: DataFrame) -> DataFrame:
    """The columns of the customer-product history that the recommender uses."""
    return customer_products_df.select(
        "store_id", "customer_id", "product_id", "line_count", "total_kg"
    )


def category_affinity(customer_products_df: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines and kg per store, customer and category. Uncatalogued history
    is dropped; a product under two categories counts in both."""
    return (
        purchase_history(customer_products_df)
        .join(categories, "product_id", "inner")
        .groupBy("store_id", "customer_id", "category_id")
        .agg(F.sum("line_count").alias("line_count"), F.sum("total_kg").alias("total_kg"))
    )


def top_categories(affinity: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` favourite categories of each customer in each store."""
    return top_k(affinity, CUSTOMER_KEY, FAVOURITE_ORDER, k, "category_rank").select(
        "store_id", "customer_id", "category_id", "category_rank"
    )


def attach_category(store_products_df: DataFrame, categories: DataFrame) -> DataFrame:
    """Store-product measures with the product's category; uncatalogued
    products keep a NULL category."""
    return store_products_df.drop("revenue").join(categories, "product_id", "left")


def bestsellers(store_products_df: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of each category in each store."""
    return top_k(
        attach_category(store_products_df, categories),
        ["store_id", "category_id"],
        BESTSELLER_ORDER,
        k,
        "product_rank",
    ).select("store_id", "category_id", "product_id", "product_rank")


def candidate_products(
    favourites: DataFrame,
    best: DataFrame,
    customer_products_df: DataFrame,
    per_category: int = 3,
) -> DataFrame:
    """Each favourite category's bestsellers minus what the customer bought
    in that store, first ``per_category`` kept, with 0-based ``pos``."""
    # Ranks instead of products, and only of bestsellers, so that one short list per favourite category is moved.
    bought = customer_products_df.select("store_id", "customer_id", "product_id").join(best, ["store_id", "product_id"])
    seen = bought.groupBy(*CUSTOMER_KEY, "category_id").agg(F.collect_set("product_rank").alias("seen"))
    lists = best.groupBy("store_id", "category_id").agg(F.array_sort(F.collect_list(F.struct("product_rank", "product_id"))).alias("best"))
    offered = favourites.join(seen, [*CUSTOMER_KEY, "category_id"], "left").join(lists, ["store_id", "category_id"])
    unseen = F.filter("best", lambda b: ~F.coalesce(F.array_contains("seen", b["product_rank"]), F.lit(False)))
    kept = F.slice(unseen, 1, per_category)["product_id"]
    return offered.select(*CUSTOMER_KEY, "category_rank", F.posexplode(kept).alias("pos", "product_id"))


def recommendation_lists(candidates: DataFrame, k: int = 5) -> DataFrame:
    """Interleave candidates by (pos, category_rank, product_id) and keep the
    first ``k`` per store and customer."""
    order = F.struct("pos", "category_rank", "product_id")
    return candidates.groupBy(*CUSTOMER_KEY).agg(
        F.slice(ordered_values(order, F.col("product_id")), 1, k).alias("recommended")
    )


def recommend(
    customer_products_df: DataFrame,
    store_products_df: DataFrame,
    products: DataFrame,
    favourites_k: int = 5,
    bestsellers_k: int = 10,
    per_category: int = 3,
    list_length: int = 5,
) -> DataFrame:
    """The whole recommender: ``store_id, customer_id, recommended``."""
    categories = product_categories(products)
    favourites = top_categories(category_affinity(customer_products_df, categories), favourites_k)
    best = bestsellers(store_products_df, categories, bestsellers_k)
    candidates = candidate_products(favourites, best, customer_products_df, per_category)
    return recommendation_lists(candidates, list_length)
