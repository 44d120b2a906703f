"""Products with overlapping buyer sets, found with MinHash sketches.

A product's buyer set is summarised by ``bands * rows`` MinHash values, each
the minimum of a seeded hash over its buyers. That is a plain ``min``
aggregate, so a product bought by millions is reduced map-side and never
collected. Products whose values agree on every row of some band become
candidate pairs (locality-sensitive hashing); a pair with Jaccard similarity
J is a candidate with probability ``1 - (1 - J^rows)^bands``. Candidates are
then checked exactly: their shared buyers are counted with joins, so every
reported similarity is the true one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS = 25
ROWS = 3


def buyer_sets(customer_products_df: DataFrame) -> DataFrame:
    """Distinct (product_id, buyer) with buyer a hash of (store, customer)."""
    return (
        customer_products_df.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("product_id", F.xxhash64("store_id", "customer_id").alias("buyer"))
        .distinct()
    )


def minhash_signatures(buyers: DataFrame, size: int) -> DataFrame:
    """``product_id, m0 .. m{size-1}``: seeded minimum hashes per product."""
    mins = [F.min(F.xxhash64(F.lit(seed), F.col("buyer"))).alias(f"m{seed}") for seed in range(size)]
    return buyers.groupBy("product_id").agg(*mins)


def candidate_pairs(signatures: DataFrame, bands: int, rows: int) -> DataFrame:
    """Product pairs (a < b) sharing all values of at least one band."""
    band_keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"m{b * rows + r}") for r in range(rows)]).alias("key"),
            )
            for b in range(bands)
        ]
    )
    buckets = signatures.select("product_id", F.explode(band_keys).alias("k")).select(
        "product_id", "k.band", "k.key"
    )
    left = buckets.withColumnRenamed("product_id", "product_a")
    right = buckets.withColumnRenamed("product_id", "product_b")
    return (
        left.join(right, ["band", "key"])
        .where(F.col("product_a") < F.col("product_b"))
        .select("product_a", "product_b")
        .distinct()
    )


def exact_jaccard(pairs: DataFrame, buyers: DataFrame) -> DataFrame:
    """True Jaccard similarity of each candidate pair from shared-buyer counts."""
    sizes = buyers.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a_buyers = buyers.withColumnRenamed("product_id", "product_a")
    b_buyers = buyers.withColumnRenamed("product_id", "product_b")
    shared = (
        pairs.join(a_buyers, "product_a")
        .join(b_buyers, ["product_b", "buyer"], "left_semi")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    size_a = sizes.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    size_b = sizes.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    return shared.join(size_a, "product_a").join(size_b, "product_b").select(
        "product_a",
        "product_b",
        (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("est_jaccard"),
    )


def approx_similar_products(
    customer_products_df: DataFrame, min_jaccard: float = 0.2, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Product pairs with Jaccard similarity of buyer sets of at least
    ``min_jaccard``, found through MinHash candidates."""
    buyers = buyer_sets(customer_products_df)
    pairs = candidate_pairs(minhash_signatures(buyers, bands * rows), bands, rows)
    return exact_jaccard(pairs, buyers).where(F.col("est_jaccard") >= min_jaccard)
