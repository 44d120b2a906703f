"""Store, customer and product reports over the latest sale lines.

All of these are grouped aggregations or windows over bounded groups (a
store's days, a product's months, a customer's stores), so Spark's partial
aggregation shrinks every group before it is shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import growth, line_value, month_start, ratio
from tillroll.operators.ranking import first_per_group, top_k

def revenue() -> Column:
    """Value of each line: net unit price times quantity."""
    return line_value("net_price", "quantity_kg")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def dated(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("purchase_date").isNotNull())


def identified(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("customer_id").isNotNull())


def store_daily_sales(latest: DataFrame) -> DataFrame:
    """Receipts, lines, buyers, anonymous lines, kg and revenue per store day."""
    # Distinct counts copy their input, so receipts are summed up first.
    receipts = dated(latest).groupBy("store_id", "purchase_date", "sale_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity_kg").alias("kg"), F.sum(revenue()).alias("revenue")
    )
    anonymous = F.when(F.col("customer_id").isNull(), F.col("lines")).otherwise(0)
    return receipts.groupBy("store_id", "purchase_date").agg(
        F.count_distinct("sale_id").alias("receipts"),
        F.sum("lines").alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(anonymous).alias("anonymous_lines"),
        F.sum("kg").alias("kg"),
        F.sum("revenue").alias("revenue"),
    )


def basket_summary(latest: DataFrame) -> DataFrame:
    """One row per receipt (store, sale): date, buyer, lines, products, kg,
    value paid and discount given."""
    return latest.groupBy("store_id", "sale_id").agg(
        F.max("purchase_date").alias("purchase_date"),
        F.max("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity_kg").alias("kg"),
        F.sum(revenue()).alias("paid"),
        F.sum(line_value("discount", "quantity_kg")).alias("discount_value"),
    )


def customer_rfm(latest: DataFrame, as_of: _dt.date | str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary value per store and customer."""
    return (
        dated(identified(latest))
        .groupBy("store_id", "customer_id")
        .agg(
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
            F.count_distinct("sale_id").alias("receipts"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(revenue()).alias("monetary"),
        )
        .select(
            "store_id",
            "customer_id",
            "first_purchase",
            "last_purchase",
            F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase")).alias("recency_days"),
            "receipts",
            "lines",
            "monetary",
        )
    )


def top_customers(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` identified customers with the highest revenue per store."""
    per_customer = (
        identified(latest)
        .groupBy("store_id", "customer_id")
        .agg(F.sum(revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    return top_k(
        per_customer, ["store_id"], [("revenue", "desc"), ("customer_id", "asc")], k, "customer_rank"
    ).select("store_id", "customer_rank", "customer_id", "revenue", "lines")


def catalogue_names(products: DataFrame) -> DataFrame:
    """One name per product id: the smallest non-NULL catalogue name."""
    return products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))


def store_top_products(store_products_df: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per store, with names.

    Names are joined after the cut, so the join sees ``k`` rows per store."""
    best = top_k(
        store_products_df,
        ["store_id"],
        [("revenue", "desc"), ("product_id", "asc")],
        k,
        "product_rank",
    )
    return best.join(catalogue_names(products), "product_id", "left").select(
        "store_id", "product_rank", "product_id", "product_name", "line_count", "revenue"
    )


def category_revenue_share(store_products_df: DataFrame, categories: DataFrame) -> DataFrame:
    """Each catalogue category's share of its store's revenue."""
    by_category = (
        store_products_df.join(categories, "product_id", "left")
        .groupBy("store_id", "category_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    per_store = store_products_df.groupBy("store_id").agg(F.sum("revenue").alias("store_revenue"))
    return by_category.join(per_store, "store_id").select(
        "store_id",
        "category_id",
        "revenue",
        "store_revenue",
        ratio("revenue", "store_revenue").alias("share"),
    )


def discount_depth(latest: DataFrame) -> DataFrame:
    """How often and how deeply prices are discounted per store and month."""
    return (
        dated(latest)
        .groupBy("store_id", month_start("purchase_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _count_if(F.col("discount") > 0).alias("discounted_lines"),
            F.sum(line_value("discount", "quantity_kg")).alias("discount_value"),
            F.sum(line_value("gross_price", "quantity_kg")).alias("gross_value"),
        )
        .withColumn("discount_rate", ratio("discount_value", "gross_value"))
    )


def _months_apart(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def _customer_months(latest: DataFrame) -> DataFrame:
    """Distinct active months of each (store, customer), with the first one."""
    months = (
        dated(identified(latest))
        .select("store_id", "customer_id", month_start("purchase_date").alias("month"))
        .distinct()
    )
    first = Window.partitionBy("store_id", "customer_id")
    return months.withColumn("first_month", F.min("month").over(first))


def cohort_retention(latest: DataFrame) -> DataFrame:
    """Share of each monthly cohort of a store still buying k months later."""
    active = (
        _customer_months(latest)
        .withColumn("month_offset", _months_apart(F.col("month"), F.col("first_month")))
        .groupBy("store_id", F.col("first_month").alias("cohort_month"), "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = active.where(F.col("month_offset") == 0).select(
        "store_id", "cohort_month", F.col("active").alias("cohort_size")
    )
    return active.join(sizes, ["store_id", "cohort_month"]).select(
        "store_id",
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning(latest: DataFrame) -> DataFrame:
    """New and returning buyers and anonymous receipts per store and month."""
    buyers = (
        _customer_months(latest)
        .groupBy("store_id", "month")
        .agg(
            _count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
            _count_if(F.col("month") > F.col("first_month")).alias("returning_customers"),
        )
    )
    receipts = (
        dated(latest)
        .groupBy("store_id", month_start("purchase_date").alias("month"))
        .agg(
            F.count_distinct(F.when(F.col("customer_id").isNull(), F.col("sale_id"))).alias(
                "anonymous_receipts"
            ),
            F.count_distinct("sale_id").alias("receipts"),
        )
    )
    return receipts.join(buyers, ["store_id", "month"], "left").select(
        "store_id",
        "month",
        F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
        F.coalesce("returning_customers", F.lit(0)).alias("returning_customers"),
        "anonymous_receipts",
        "receipts",
    )


QUARTER_COLUMNS = [f"q{y}_{q}" for y in (2023, 2024) for q in (1, 2, 3, 4)]


def store_quarter_pivot(latest: DataFrame) -> DataFrame:
    """Revenue of each store in each quarter of 2023 and 2024, one column each.

    The quarter labels are listed up front, so the pivot needs no extra pass
    to discover them."""
    rows = dated(latest).where(
        F.col("purchase_date").between(F.lit("2023-01-01").cast("date"), F.lit("2024-12-31").cast("date"))
    )
    label = F.concat(
        F.lit("q"), F.year("purchase_date").cast("string"), F.lit("_"), F.quarter("purchase_date").cast("string")
    )
    return (
        rows.withColumn("quarter", label)
        .groupBy("store_id")
        .pivot("quarter", QUARTER_COLUMNS)
        .agg(F.sum(revenue()))
        .select("store_id", *[F.col(c).cast("double").alias(c) for c in QUARTER_COLUMNS])
    )


def _age_on(birth: Column, on: _dt.date) -> Column:
    before_birthday = (F.month(birth) > on.month) | (
        (F.month(birth) == on.month) & (F.dayofmonth(birth) > on.day)
    )
    return F.lit(on.year) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def _band(value: Column, allowed: list[str]) -> Column:
    clean = F.upper(F.trim(value))
    return F.when(clean.isin(*allowed), clean).otherwise(F.lit("unknown"))


def customer_profiles(customers: DataFrame, on: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """One demographic profile per customer id: type, sex and age band.

    An id listed more than once uses its smallest row in (type, sex, birth
    date), NULLs last."""
    chosen = first_per_group(
        customers,
        ["customer_id"],
        [("customer_type", "asc"), ("customer_sex", "asc"), ("birth_date", "asc")],
    )
    age = _age_on(F.col("birth_date"), on)
    age_band = (
        F.when(F.col("birth_date").isNull() | (age < 0) | (age > 110), F.lit("unknown"))
        .when(age <= 24, F.lit("0-24"))
        .when(age <= 39, F.lit("25-39"))
        .when(age <= 59, F.lit("40-59"))
        .otherwise(F.lit("60+"))
    )
    return chosen.select(
        "customer_id",
        _band(F.col("customer_type"), ["PF", "PJ"]).alias("ctype"),
        _band(F.col("customer_sex"), ["M", "F"]).alias("sex"),
        age_band.alias("age_band"),
    )


def customer_demographics(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, lines and revenue per store by customer type, sex and age."""
    unknown = F.lit("unknown")
    return (
        identified(latest)
        .join(customer_profiles(customers), "customer_id", "left")
        .groupBy(
            "store_id",
            F.coalesce("ctype", unknown).alias("ctype"),
            F.coalesce("sex", unknown).alias("sex"),
            F.coalesce("age_band", unknown).alias("age_band"),
        )
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(revenue()).alias("revenue"),
        )
    )


def returns_report(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Returned lines, kg and value per store and product, with the return
    rate and the catalogue name."""
    is_return = F.col("quantity_kg") < 0
    per_pair = latest.groupBy("store_id", "product_id").agg(
        _count_if(is_return).alias("return_lines"),
        F.sum(F.when(is_return, -F.col("quantity_kg"))).alias("returned_kg"),
        F.sum(F.when(is_return, -revenue())).alias("returned_value"),
        F.count(F.lit(1)).alias("lines"),
    )
    return (
        per_pair.where(F.col("return_lines") > 0)
        .join(catalogue_names(products), "product_id", "left")
        .select(
            "store_id",
            "product_id",
            "return_lines",
            "returned_kg",
            "returned_value",
            (F.col("return_lines") / F.col("lines")).alias("return_rate"),
            "product_name",
        )
    )


def year_over_year(daily: DataFrame, year: int = 2024) -> DataFrame:
    """Monthly revenue and receipts of ``year`` against the year before."""
    monthly = daily.groupBy("store_id", month_start("purchase_date").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("receipts").alias("receipts")
    )
    this_year = monthly.where(F.year("month") == year)
    last_year = monthly.where(F.year("month") == year - 1).select(
        "store_id",
        F.add_months("month", 12).alias("month"),
        F.col("revenue").alias("revenue_ly"),
        F.col("receipts").alias("receipts_ly"),
    )
    return this_year.join(last_year, ["store_id", "month"], "left").select(
        "store_id",
        "month",
        "revenue",
        "receipts",
        "revenue_ly",
        "receipts_ly",
        growth("revenue", "revenue_ly").alias("growth"),
    )


BASKET_BUCKETS = ["1", "2", "3-5", "6-10", "11+"]


def basket_size_histogram(baskets: DataFrame) -> DataFrame:
    """Receipts per store by number of lines, with share and mean value."""
    lines = F.col("lines")
    bucket = (
        F.when(lines == 1, "1")
        .when(lines == 2, "2")
        .when(lines <= 5, "3-5")
        .when(lines <= 10, "6-10")
        .otherwise("11+")
    )
    counts = baskets.groupBy("store_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("receipts"), F.avg("paid").alias("avg_paid")
    )
    store_total = F.sum("receipts").over(Window.partitionBy("store_id"))
    return counts.select(
        "store_id", "bucket", "receipts", (F.col("receipts") / store_total).alias("share"), "avg_paid"
    )


def product_monthly_trend(latest: DataFrame) -> DataFrame:
    """Monthly revenue per product against the month before and a year before."""
    monthly = (
        dated(latest)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", month_start("purchase_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(revenue()).alias("revenue"))
    )

    def shifted(months: int, name: str) -> DataFrame:
        return monthly.select(
            "product_id", F.add_months("month", months).alias("month"), F.col("revenue").alias(name)
        )

    return (
        monthly.join(shifted(1, "prev_revenue"), ["product_id", "month"], "left")
        .join(shifted(12, "ly_revenue"), ["product_id", "month"], "left")
        .select(
            "product_id",
            "month",
            "lines",
            "revenue",
            "prev_revenue",
            growth("revenue", "prev_revenue").alias("mom_growth"),
            growth("revenue", "ly_revenue").alias("yoy_growth"),
        )
    )


def store_loyalty(latest: DataFrame) -> DataFrame:
    """Stores used per customer, the main store and its share of receipts."""
    per_store = (
        identified(latest)
        .groupBy("customer_id", "store_id")
        .agg(F.count_distinct("sale_id").alias("receipts"))
    )
    best = F.min(F.struct((-F.col("receipts")).alias("neg"), F.col("store_id").alias("store")))
    return (
        per_store.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("stores"),
            F.sum("receipts").alias("receipts"),
            best.alias("best"),
        )
        .select(
            "customer_id",
            "stores",
            "receipts",
            F.col("best.store").alias("main_store"),
            ratio(-F.col("best.neg"), F.col("receipts")).alias("main_share"),
        )
    )


def recommendation_coverage(customer_products_df: DataFrame, lists: DataFrame, full: int = 5) -> DataFrame:
    """Customers per store, how many get a list, and how long the lists are."""
    customers = customer_products_df.groupBy("store_id").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    listed = lists.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("with_list"),
        F.sum(F.size("recommended")).cast("long").alias("items"),
        _count_if(F.size("recommended") == full).alias("full_lists"),
    )
    return customers.join(listed, "store_id", "left").select(
        "store_id",
        "customers",
        F.coalesce("with_list", F.lit(0)).cast("long").alias("with_list"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("full_lists", F.lit(0)).cast("long").alias("full_lists"),
        ratio("items", "with_list").alias("avg_length"),
    )


def revenue_anomalies(daily: DataFrame, days: int = 28, min_days: int = 20, threshold: float = 3.0) -> DataFrame:
    """Store days whose revenue is ``threshold`` standard deviations or more
    away from the store's previous ``days`` days with revenue."""
    with_revenue = daily.where(F.col("revenue").isNotNull()).withColumn(
        "day", F.unix_date("purchase_date")
    )
    w = Window.partitionBy("store_id").orderBy("day").rangeBetween(-days, -1)
    scored = with_revenue.select(
        "store_id",
        "purchase_date",
        "revenue",
        F.count("revenue").over(w).alias("n"),
        F.avg("revenue").over(w).alias("mean"),
        F.stddev_pop("revenue").over(w).alias("std"),
    ).withColumn("z", ratio(F.col("revenue") - F.col("mean"), "std"))
    return scored.where(
        (F.col("n") >= min_days) & (F.col("std") > 0) & (F.abs("z") >= threshold)
    ).select("store_id", "purchase_date", "revenue", "mean", "std", "z")


def price_history(latest: DataFrame) -> DataFrame:
    """Periods of constant shelf price per product from observed gross prices.

    A day's price is the gross price seen on most lines, ties to the higher
    price; a period is a run of consecutive observed days with one price."""
    rows = dated(latest).where(F.col("product_id").isNotNull() & F.col("gross_price").isNotNull())
    per_price = rows.groupBy("product_id", "purchase_date", "gross_price").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_day = per_price.groupBy("product_id", "purchase_date").agg(
        F.max(F.struct("n", "gross_price")).alias("top"), F.sum("n").alias("lines")
    ).select("product_id", "purchase_date", F.col("top.gross_price").alias("price"), "lines")
    by_day = Window.partitionBy("product_id").orderBy("purchase_date")
    changes = per_day.withColumn(
        "starts",
        F.when(F.lag("price").over(by_day).eqNullSafe(F.col("price")), 0).otherwise(1),
    ).withColumn("period", F.sum("starts").over(by_day))
    return changes.groupBy("product_id", "period").agg(
        F.min("purchase_date").alias("valid_from"),
        F.max("purchase_date").alias("valid_to"),
        F.first("price").alias("price"),
        F.count(F.lit(1)).alias("days"),
        F.sum("lines").alias("lines"),
    ).select("product_id", "valid_from", "valid_to", "price", "days", "lines")
