"""What stores offer and at which shelf prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.reports import dated


def store_basket_mix(latest: DataFrame, departments: DataFrame) -> DataFrame:
    """Share of each store's receipts that have a product of a department.

    ``departments`` pairs products with top-level departments; products
    without one count under NULL."""
    bought = latest.where(F.col("sale_id").isNotNull()).select("store_id", "sale_id", "product_id")
    mix = (
        bought.join(departments, "product_id", "left")
        .select("store_id", "department_id", "sale_id")
        .distinct()
        .groupBy("store_id", "department_id")
        .agg(F.count(F.lit(1)).alias("receipts"))
    )
    totals = bought.groupBy(F.col("store_id").alias("store")).agg(F.count_distinct("sale_id").alias("store_receipts"))
    joined = mix.join(totals, F.col("store_id").eqNullSafe(F.col("store"))).drop("store")
    return joined.withColumn("share", F.col("receipts") / F.col("store_receipts"))


def month_prices(latest: DataFrame) -> DataFrame:
    """Mean day price per product and month; a day's price is the one on most
    of its lines, ties to the higher."""
    price = F.col("gross_price")
    lines = dated(latest).where(F.col("product_id").isNotNull() & (price > 0) & (price < float("inf")))
    counted = lines.groupBy("product_id", "purchase_date", "gross_price").agg(F.count(F.lit(1)).alias("n"))
    days = counted.groupBy("product_id", "purchase_date").agg(F.max(F.struct("n", "gross_price")).alias("top"))
    month = F.trunc("purchase_date", "month").alias("month")
    return days.groupBy("product_id", month).agg(F.avg("top.gross_price").alias("price"))


def category_price_index(latest: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Chained price index per category and month, 100 where a chain begins.

    A month is linked to the category's previous month with prices by the
    products that were priced in both."""
    prices = month_prices(latest).join(product_categories.where("category_id IS NOT NULL").distinct(), "product_id")
    by_month = Window.partitionBy("category_id").orderBy("month")
    months = prices.groupBy("category_id", "month").agg(F.count(F.lit(1)).alias("products"))
    months = months.withColumn("before", F.lag("month").over(by_month))
    earlier = prices.select("category_id", "product_id", F.col("month").alias("before"), F.col("price").alias("old"))
    both = prices.join(months.select("category_id", "month", "before"), ["category_id", "month"]).join(
        earlier, ["category_id", "product_id", "before"]
    )
    links = both.groupBy("category_id", "month").agg(
        F.count(F.lit(1)).alias("matched"), F.avg(F.log(F.col("price") / F.col("old"))).alias("change")
    )
    linked = months.join(links, ["category_id", "month"], "left").withColumn("matched", F.coalesce("matched", F.lit(0)))
    chained = linked.withColumn("chain", F.sum((F.col("matched") == 0).cast("int")).over(by_month))
    in_chain = Window.partitionBy("category_id", "chain").orderBy("month")
    index = 100 * F.exp(F.coalesce(F.sum("change").over(in_chain), F.lit(0.0)))
    return chained.select("category_id", "month", "products", "matched", F.exp("change").alias("link"), index.alias("price_index"))


def assortment_gaps(store_products: DataFrame, catalogue: DataFrame, widespread: float = 0.5) -> DataFrame:
    """Catalogued products that more than ``widespread`` of all stores sell,
    for each store that doesn't, with their median revenue.

    ``store_products`` is read several times, so it should be stored."""
    stores = store_products.select("store_id").distinct()
    least = widespread * stores.count()
    sold = store_products.where(F.col("product_id").isNotNull())
    names = catalogue.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    common = (
        sold.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("selling_stores"), F.median("revenue").alias("typical_revenue"), F.collect_set(F.coalesce("store_id", F.lit(""))).alias("sellers"))
        .where(F.col("selling_stores") > least)
        .join(names, "product_id")
    )
    # The chain's stores are few, so each widespread product can carry them all.
    everywhere = stores.agg(F.collect_set("store_id").alias("stores"))
    missing = F.explode(F.array_except("stores", "sellers")).alias("store_id")
    return common.join(F.broadcast(everywhere)).select(missing, "product_id", "selling_stores", "typical_revenue", "product_name")
