"""Approximate and sampled views for fast dashboards.

Each is a built-in Spark aggregate with a fixed memory bound per group
(HyperLogLog++ for distinct counts, a quantile summary for percentiles) or
a per-row hash decision (sampling), so no group is ever collected whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.feeds import SALE_KEY

TWO_TO_53 = 2**53


def approx_distinct_customers(latest: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buyers and exact lines per store and product.

    A sketch grows with its buyers up to a fixed size, so the many products
    with few buyers take little memory."""
    # The standard error of a sketch of 2^n counters is 1.04 / sqrt(2^n).
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_error))))
    # As a number, since sketches leave out empty text.
    buyer = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    return latest.groupBy("store_id", "product_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(buyer, size)), F.lit(0)).alias("approx_customers"),
        F.count(F.lit(1)).alias("line_count"),
    )


def heavy_hitter_products(latest: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Products making up about ``min_share`` of a store's lines or more, with estimates of their lines.

    A sketch per store keeps ``tracked`` counters, however many products it has. Estimates
    are off by 0.04% of the lines at most, so all products of ``min_share`` are found, and none
    of less than half of it."""
    # A missing product is an item too.
    items = latest.select("store_id", F.coalesce(F.concat(F.lit("="), "product_id"), F.lit("")).alias("item"))
    most = int(2 / min_share)
    top = items.groupBy("store_id").agg(F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    found = top.select("store_id", "n", F.explode("top").alias("found")).where(F.col("found.count") >= 0.75 * min_share * F.col("n"))
    product = F.when(F.col("found.item") != "", F.substr("found.item", F.lit(2)))
    return found.select("store_id", product.alias("product_id"), F.col("found.count").alias("est_lines"))


def basket_value_quantiles(baskets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of receipt value per store."""
    q = F.percentile_approx("paid", [0.5, 0.9, 0.99], accuracy)
    return (
        baskets.where(F.col("paid").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("receipts"), q.alias("q"))
        .select("store_id", "receipts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def stratified_sample(latest: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each line with probability ``fraction``, decided by a hash of its
    key and the seed, so every store is sampled at the same rate and the
    same seed always gives the same sample."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in SALE_KEY])
    u = F.pmod(h, F.lit(TWO_TO_53)) / F.lit(float(TWO_TO_53))
    return latest.where(u < F.lit(fraction))
