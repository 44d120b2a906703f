"""Data-quality checks on landed sale lines and the raw registers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_value, month_start
from tillroll.sources.feeds import SALE_COLUMNS, SALE_KEY, SALE_NUMBER_COLUMNS

PRICE_TOLERANCE = 0.005


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def price_mismatch() -> Column:
    g, d, n = F.col("gross_price"), F.col("discount"), F.col("net_price")
    return g.isNotNull() & d.isNotNull() & n.isNotNull() & (F.abs(g - d - n) > PRICE_TOLERANCE)


# Checks a sale line can fail, in the order they are reported.
def quarantine_checks() -> list[tuple[str, Column]]:
    purchase, processing = F.col("purchase_date"), F.col("processing_date")
    return [
        ("missing_sale_id", F.col("sale_id").isNull()),
        ("missing_product_id", F.col("product_id").isNull()),
        ("bad_purchase_date", purchase.isNull()),
        ("bad_processing_date", processing.isNull()),
        ("missing_number", F.greatest(*[F.col(c).isNull() for c in SALE_NUMBER_COLUMNS])),
        ("negative_quantity", F.col("quantity_kg") < 0),
        ("price_mismatch", price_mismatch()),
        (
            "processed_before_purchase",
            purchase.isNotNull() & processing.isNotNull() & (processing < purchase),
        ),
    ]


def failed_checks() -> Column:
    """Array of the names of the checks a typed sale line fails."""
    flagged = F.array(
        *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in quarantine_checks()]
    )
    return F.filter(flagged, lambda x: x.isNotNull())


def with_reasons(typed_sales: DataFrame) -> DataFrame:
    """Every typed sale line with ``reasons``; empty reasons means accepted."""
    return typed_sales.select(*SALE_COLUMNS, failed_checks().alias("reasons"))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).select(*SALE_COLUMNS)


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") > 0)


def price_checks(raw_sales: DataFrame) -> DataFrame:
    """Missing, inconsistent and over-discounted prices per store."""
    prices = ["gross_price", "discount", "net_price"]
    return (
        raw_sales.groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _count_if(F.greatest(*[F.col(c).isNull() for c in prices])).alias("missing_price"),
            _count_if(price_mismatch()).alias("mismatched"),
            _count_if(F.col("discount") > F.col("gross_price")).alias("over_discount"),
            _count_if(F.col("quantity_kg") < 0).alias("negative_quantity"),
        )
        .withColumn("mismatch_share", F.col("mismatched") / F.col("lines"))
    )


def replay_audit(typed_sales: DataFrame) -> DataFrame:
    """Sale lines received more than once: versions, exact copies and how
    their dates differ."""
    dates = lambda name: F.size(F.collect_set(name)).cast("long").alias(f"{name}s")
    return (
        typed_sales.groupBy(*SALE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy(*SALE_KEY)
        .agg(
            F.sum("copies").alias("versions"),
            F.count(F.lit(1)).alias("distinct_rows"),
            # As many as there are calendar days at most.
            dates("processing_date"),
            dates("purchase_date"),
            F.min("processing_date").alias("first_processing"),
            F.max("processing_date").alias("last_processing"),
        )
        .where(F.col("versions") > 1)
        .select(
            *SALE_KEY,
            "versions",
            (F.col("versions") - F.col("distinct_rows")).alias("exact_copies"),
            "processing_dates",
            "purchase_dates",
            "first_processing",
            "last_processing",
        )
    )


def late_arrivals(typed_sales: DataFrame, lag_days: int = 3) -> DataFrame:
    """Lines processed more than ``lag_days`` after purchase, per store and
    processing month."""
    lag = F.datediff("processing_date", "purchase_date")
    return (
        typed_sales.where(F.col("purchase_date").isNotNull() & F.col("processing_date").isNotNull())
        .groupBy("store_id", month_start("processing_date").alias("processing_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _count_if(lag > lag_days).alias("late_lines"),
            F.max(lag).alias("max_lag_days"),
        )
        .withColumn("late_share", F.col("late_lines") / F.col("lines"))
    )


def _conflicts(rows: DataFrame, source: str, id_col: str) -> DataFrame:
    others = [c for c in rows.columns if c != id_col]
    whole_row = F.struct(*[F.col(c) for c in rows.columns])
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole_row).alias("distinct_rows"),
    ]
    # A column differs when its smallest and largest value (NULL included) differ.
    for c in others:
        boxed = F.struct(F.col(c).alias("v"))
        aggs.append((~F.min(boxed).eqNullSafe(F.max(boxed))).alias(f"__differs_{c}"))
    per_id = rows.groupBy(id_col).agg(*aggs).where(F.col("rows") > 1)
    differing = F.filter(
        F.array(*[F.when(F.col(f"__differs_{c}"), F.lit(c)) for c in sorted(others)]),
        lambda x: x.isNotNull(),
    )
    return per_id.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("id"),
        "rows",
        "distinct_rows",
        differing.alias("differing"),
    )


def register_conflicts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids listed more than once, and which of their
    columns disagree."""
    return _conflicts(customers, "customer", "customer_id").unionByName(
        _conflicts(products, "product", "product_id")
    )


def uncatalogued_products(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Sold product ids with no catalogue row of exactly the same text."""
    catalogue = products.select("product_id").distinct()
    sold = latest.where(F.col("product_id").isNotNull())
    missing = (
        sold.join(catalogue, "product_id", "left_anti")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("store_id").alias("stores"),
            F.sum(line_value("net_price", "quantity_kg")).alias("revenue"),
        )
    )
    trimmed = catalogue.select(F.col("product_id").alias("trimmed"), F.lit(True).alias("trimmed_match"))
    return (
        missing.withColumn("trimmed", F.regexp_replace("product_id", "^0+", ""))
        .join(trimmed, "trimmed", "left")
        .select(
            "product_id",
            "lines",
            "stores",
            "revenue",
            F.coalesce("trimmed_match", F.lit(False)).alias("trimmed_match"),
        )
    )


def store_quality(raw_sales: DataFrame, latest: DataFrame) -> DataFrame:
    """Per store: raw lines, lines removed as replays and quarantined lines."""
    checked = with_reasons(raw_sales)
    raw = checked.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        _count_if(F.size("reasons") > 0).alias("quarantined"),
    )
    kept = latest.groupBy("store_id").agg(F.count(F.lit(1)).alias("kept_lines"))
    return raw.join(kept, "store_id", "left").select(
        "store_id",
        (F.col("raw_lines") - F.coalesce("kept_lines", F.lit(0))).alias("replayed_lines"),
        "quarantined",
    )


__all__ = [
    "accepted",
    "failed_checks",
    "late_arrivals",
    "price_checks",
    "quarantined",
    "register_conflicts",
    "replay_audit",
    "store_quality",
    "uncatalogued_products",
    "with_reasons",
]
