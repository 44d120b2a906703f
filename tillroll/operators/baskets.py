"""Market-basket analysis over receipts.

A receipt is a (store, sale) pair; its items are its distinct products.
Pair counting keeps only products that can still reach the minimum (a pair
is never more frequent than either of its products), so the pairs formed
inside a receipt are pairs of frequent products only. Larger itemsets use
Spark's parallel FP-growth, which grows patterns per item without listing
all combinations of a receipt.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECEIPT = ["store_id", "sale_id"]


def receipt_items(latest: DataFrame) -> DataFrame:
    """Distinct (store, sale, product) of receipts with a sale id."""
    return (
        latest.where(F.col("sale_id").isNotNull() & F.col("product_id").isNotNull())
        .select(*RECEIPT, "product_id")
        .distinct()
    )


def receipt_count(latest: DataFrame) -> int:
    """Number of receipts (one number returned to the driver)."""
    return latest.where(F.col("sale_id").isNotNull()).select(*RECEIPT).distinct().count()


def co_purchase_pairs(latest: DataFrame, min_receipts: int = 10) -> DataFrame:
    """Product pairs held together by at least ``min_receipts`` receipts."""
    items = receipt_items(latest)
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("receipts_one"))
    frequent = per_product.where(F.col("receipts_one") >= min_receipts).select("product_id")
    kept = items.join(frequent, "product_id", "left_semi")
    a = kept.select(*RECEIPT, F.col("product_id").alias("product_a"))
    b = kept.select(*RECEIPT, F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, RECEIPT)
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("receipts"))
        .where(F.col("receipts") >= min_receipts)
    )
    counts_a = per_product.select(F.col("product_id").alias("product_a"), F.col("receipts_one").alias("receipts_a"))
    counts_b = per_product.select(F.col("product_id").alias("product_b"), F.col("receipts_one").alias("receipts_b"))
    total = receipt_count(latest)
    return (
        pairs.join(counts_a, "product_a")
        .join(counts_b, "product_b")
        .select(
            "product_a",
            "product_b",
            "receipts",
            (F.col("receipts") / F.lit(float(total))).alias("support"),
            "receipts_a",
            "receipts_b",
        )
    )


def frequent_itemsets(latest: DataFrame, min_support: float = 0.005, max_size: int = 3) -> DataFrame:
    """Itemsets of up to ``max_size`` products on at least ``min_support`` of
    all receipts, with their receipt counts and support."""
    baskets = (
        latest.where(F.col("sale_id").isNotNull())
        .groupBy(*RECEIPT)
        .agg(F.collect_set("product_id").alias("items"))
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    total = receipt_count(latest)
    return model.freqItemsets.where(F.size("items") <= max_size).select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").alias("receipts"),
        (F.col("freq") / F.lit(float(total))).alias("support"),
    )


def association_rules(itemsets: DataFrame, min_confidence: float = 0.2) -> DataFrame:
    """Rules antecedent → consequent from itemsets of size two or more, with
    confidence and lift, each looked up by joining the itemset table."""
    sized = itemsets.where(F.col("size") >= 2)
    rules = sized.select(
        F.col("items"), F.col("receipts"), F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("receipts").alias("antecedent_receipts"))
    singles = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("consequent_support")
    )
    return (
        rules.join(antecedents, "antecedent")
        .join(singles, "consequent")
        .withColumn("confidence", F.col("receipts") / F.col("antecedent_receipts"))
        .where(F.col("confidence") >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            "receipts",
            "confidence",
            (F.col("confidence") / F.col("consequent_support")).alias("lift"),
        )
    )
