"""The layered refresh: raw feeds → bronze → silver → gold, table by table.

Every step reads only what earlier steps wrote under the lake root, so a
step can be run on its own, and every table counts only once its write has
finished. Bronze sales grows by named deliveries, each loaded once;
silver tables are replaced whole; gold tables get a new generation. A table
that is up to date with its inputs is left as it is, so a refresh that was
stopped goes on where it ended.

``noop_refresh`` runs the same plans to the end without writing anything,
to time them; later steps take earlier results directly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import cleaning, dedupe, quality, recommend, sales
from tillroll.plans import core
from tillroll.sources import feeds, lake, landing
from tillroll.sources.workspace import materialize, run_folder

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
SALES_PARTITIONS = ["purchase_date", "processing_date"]
LATEST_PARTITIONS = ["store_id", "purchase_date"]

TABLES = [
    ("categories", BRONZE),
    ("customers", BRONZE),
    ("products", BRONZE),
    ("sales", BRONZE),
    ("latest_sales", SILVER),
    ("customer_products", SILVER),
    ("store_products", SILVER),
    ("product_metrics", GOLD),
    ("recommendations", GOLD),
]
LAYER = dict(TABLES)

CUSTOMER_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("total_kg", T.DoubleType()),
    ]
)
STORE_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("distinct_customers", T.LongType()),
        T.StructField("total_kg", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
RECOMMENDATIONS_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("recommended", T.ArrayType(T.StringType())),
    ]
)
SCHEMAS = {
    "sales": feeds.SALES_SCHEMA,
    "latest_sales": feeds.SALES_SCHEMA,
    "customer_products": CUSTOMER_PRODUCTS_SCHEMA,
    "store_products": STORE_PRODUCTS_SCHEMA,
    "recommendations": RECOMMENDATIONS_SCHEMA,
}


@dataclass
class Lake:
    """Where the layered tables of one lake live."""

    root: str

    def path(self, table: str) -> str:
        return lake.table_path(self.root, LAYER[table], table)

    @property
    def quarantine(self) -> str:
        """Sale lines that failed a check, with the reasons."""
        return lake.table_path(self.root, BRONZE, "quarantine")

    def read_checked(self, spark: SparkSession) -> DataFrame:
        """Bronze sales and quarantined lines with ``reasons``, empty for the former."""
        accepted = self.read(spark, "sales").withColumn("reasons", F.array().cast("array<string>"))
        rejected = lake.read_batches(spark, self.quarantine, accepted.schema)
        return accepted.unionByName(rejected.select(*accepted.columns))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a layered table; a table whose last write did not finish is
        never read (gold: the newest complete generation)."""
        schema = SCHEMAS.get(table)
        if table == "sales":
            return lake.read_batches(spark, self.path(table), schema).select(*schema.fieldNames())
        if LAYER[table] == GOLD:
            df = lake.read_newest_generation(spark, self.path(table), schema)
        elif lake.is_complete(spark, self.path(table)):
            df = lake.read_table(spark, self.path(table), schema)
        else:
            raise FileNotFoundError(f"{self.path(table)} is missing or was not written completely")
        return df if schema is None else df.select(*schema.fieldNames())


@dataclass
class ControlTotals:
    """Row count and column sums of one sales delivery in bronze."""

    delivery: str
    appended: bool
    rows: int
    sums: dict[str, float | None]


def append_sales(typed: DataFrame, lk: Lake, delivery: str, total: Sequence[str] = ("net_price",)) -> ControlTotals:
    """Load typed sale lines into bronze sales under a name, once.

    The totals are taken while the rows are written; those of a delivery that
    was loaded before are read from the table."""
    measures = {"rows": F.count(F.lit(1)), **{f"sum_{c}": F.sum(c) for c in total}}
    found = lake.append_batch(typed, lk.path("sales"), delivery, SALES_PARTITIONS, measures)
    appended = found is not None
    if not appended:
        stored = lake.read_table(typed.sparkSession, lake.batch_folder(lk.path("sales"), delivery), feeds.SALES_SCHEMA)
        found = stored.agg(*(c.alias(k) for k, c in measures.items())).first().asDict()
    return ControlTotals(delivery, appended, found["rows"], {c: found[f"sum_{c}"] for c in total})


# ---------------------------------------------------------------- bronze steps


def ingest_categories(spark: SparkSession, raw_root: str, lk: Lake) -> None:
    raw = feeds.read_category_feed(spark, raw_root)
    lake.write_snapshot(cleaning.clean_categories(raw), lk.path("categories"), single_file=True)


def ingest_customers(spark: SparkSession, raw_root: str, lk: Lake) -> None:
    raw = feeds.read_customer_feed(spark, raw_root)
    lake.write_snapshot(cleaning.clean_customers(raw), lk.path("customers"))


def ingest_products(spark: SparkSession, raw_root: str, lk: Lake) -> None:
    raw = feeds.read_product_feed(spark, raw_root)
    lake.write_snapshot(cleaning.clean_products(raw), lk.path("products"))


# ---------------------------------------------------------------- silver steps


def write_latest_sales(bronze: DataFrame, lk: Lake) -> None:
    """Replace silver latest sales by the latest versions in ``bronze``."""
    latest = dedupe.latest_versions(bronze)
    lake.overwrite_partitioned(latest, lk.path("latest_sales"), LATEST_PARTITIONS, many_folders=True, rows=bronze)


def refresh_latest_sales(spark: SparkSession, lk: Lake) -> None:
    write_latest_sales(lk.read(spark, "sales"), lk)


def refresh_customer_products(spark: SparkSession, lk: Lake) -> None:
    history = sales.customer_products(lk.read(spark, "latest_sales"))
    lake.overwrite_partitioned(history, lk.path("customer_products"), ["store_id"])


def refresh_store_products(spark: SparkSession, lk: Lake) -> None:
    per_store = sales.store_products(lk.read(spark, "latest_sales"))
    # One file per store: the table has at most one row per store and product.
    lake.overwrite_partitioned(per_store, lk.path("store_products"), ["store_id"], one_file_per_partition=True)


# ---------------------------------------------------------------- gold steps


def refresh_product_metrics(spark: SparkSession, lk: Lake, stamp: str) -> None:
    metrics = sales.product_metrics(lk.read(spark, "store_products"), lk.read(spark, "products"))
    lake.write_generation(metrics, lk.path("product_metrics"), stamp)


def refresh_recommendations(spark: SparkSession, lk: Lake, stamp: str) -> None:
    lists = recommend.recommend(
        lk.read(spark, "customer_products"), lk.read(spark, "store_products"), lk.read(spark, "products")
    )
    lake.write_generation(lists, lk.path("recommendations"), stamp, partition_by=["store_id"])


# ---------------------------------------------------------------- whole chain


STEPS = [name for name, _ in TABLES]
#: The tables and feeds that each table is built from, besides bronze sales.
INPUTS = {
    "categories": ["category_feed"],
    "customers": ["customer_feed"],
    "products": ["product_feed"],
    "latest_sales": ["sales"],
    "customer_products": ["latest_sales"],
    "store_products": ["latest_sales"],
    "product_metrics": ["store_products", "products"],
    "recommendations": ["customer_products", "store_products", "products"],
}


#: The tables that are built from sales, directly or not.
SALES_TABLES = STEPS[STEPS.index("latest_sales") :]


def _input_paths(table: str, raw_root: str, lk: Lake) -> list[str]:
    return [lk.path(i) if i in LAYER else f"{raw_root.rstrip('/')}/{i}.parquet" for i in INPUTS[table]]


def input_states(spark: SparkSession, table: str, raw_root: str, lk: Lake) -> str:
    return lake.states_of(spark, _input_paths(table, raw_root, lk))


def newest_path(spark: SparkSession, table: str, lk: Lake) -> str | None:
    """Where a table's current rows are: for gold, in its newest generation."""
    return lake.newest_generation(spark, lk.path(table)) if LAYER[table] == GOLD else lk.path(table)


def is_current(spark: SparkSession, table: str, raw_root: str, lk: Lake) -> bool:
    """True when a table (gold: its newest generation) matches its inputs."""
    path = newest_path(spark, table, lk)
    return path is not None and lake.is_current(spark, path, input_states(spark, table, raw_root, lk))


def loaded_deliveries(spark: SparkSession, lk: Lake) -> set[str]:
    return set(lake.complete_batches(spark, lk.path("sales")))


def pending_deliveries(spark: SparkSession, lk: Lake) -> set[str]:
    """Deliveries in bronze sales that some silver or gold table doesn't include yet."""
    paths = [newest_path(spark, table, lk) for table in SALES_TABLES]
    included = [lake.included_batches(spark, path) if path else set() for path in paths]
    return loaded_deliveries(spark, lk) - set.intersection(*included)


def run_layered_refresh(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    deliveries: Mapping[str, DataFrame],
    steps: Sequence[str] | None = None,
) -> list[ControlTotals]:
    """Run the chosen steps (all by default) in dependency order, each
    reading what earlier steps wrote, and return the deliveries' totals.

    ``deliveries`` has typed sale lines by name. A new name is always loaded,
    and a name that is already in bronze sales never again."""
    unknown = set(steps or []) - set(STEPS)
    if unknown:
        raise ValueError(f"unknown steps: {sorted(unknown)}")
    lk = Lake(lake_root)
    stamp = lake.generation_stamp()
    build: dict[str, Callable[[], None]] = {
        "categories": lambda: ingest_categories(spark, raw_root, lk),
        "customers": lambda: ingest_customers(spark, raw_root, lk),
        "products": lambda: ingest_products(spark, raw_root, lk),
        "latest_sales": lambda: refresh_latest_sales(spark, lk),
        "customer_products": lambda: refresh_customer_products(spark, lk),
        "store_products": lambda: refresh_store_products(spark, lk),
        "product_metrics": lambda: refresh_product_metrics(spark, lk, stamp),
        "recommendations": lambda: refresh_recommendations(spark, lk, stamp),
    }
    totals = []
    for table in STEPS:
        if steps is not None and table not in steps:
            continue
        if table == "sales":
            totals = [append_sales(lines, lk, name) for name, lines in deliveries.items()]
        elif not is_current(spark, table, raw_root, lk):
            # Taken before the inputs are read, so later changes to them aren't missed.
            states = input_states(spark, table, raw_root, lk)
            included = included_by_inputs(spark, table, lk)
            build[table]()
            path = newest_path(spark, table, lk)
            lake.mark_included(spark, path, included)
            lake.mark_inputs(spark, path, states)
    return totals


def included_by_inputs(spark: SparkSession, table: str, lk: Lake) -> set[str]:
    """The deliveries that a table includes when it is built from its inputs as they are."""
    if table not in SALES_TABLES:
        return set()
    if table == "latest_sales":
        return loaded_deliveries(spark, lk)
    return set.intersection(*(lake.included_batches(spark, lk.path(i)) for i in INPUTS[table] if i in SALES_TABLES))


def in_stores(stores: Sequence[str | None]) -> Column:
    """Rows of the given stores, of which one may be NULL."""
    known = F.col("store_id").isin(*(s for s in stores if s is not None))
    return F.coalesce(known, F.lit(None in stores))


def refresh_stores(spark: SparkSession, raw_root: str, lk: Lake, stores: Sequence[str | None]) -> None:
    """Bring the rows of ``stores`` in silver and gold up to date.

    Silver partitions of other stores aren't rewritten. The new generation of
    recommendations takes their lists from the one before."""
    scope, stamp = in_stores(stores), lake.generation_stamp()
    latest = materialize(dedupe.latest_versions(lk.read(spark, "sales").where(scope)))
    lake.replace_partitions(latest, lk.path("latest_sales"), LATEST_PARTITIONS, scope)
    history = materialize(sales.customer_products(latest))
    lake.replace_partitions(history, lk.path("customer_products"), ["store_id"], scope)
    per_store = materialize(sales.store_products(latest))
    lake.replace_partitions(per_store, lk.path("store_products"), ["store_id"], scope)
    refresh_product_metrics(spark, lk, stamp)
    lists = recommend.recommend(history, per_store, lk.read(spark, "products"))
    others = lk.read(spark, "recommendations").where(~scope)
    lake.write_generation(lists.unionByName(others), lk.path("recommendations"), stamp, partition_by=["store_id"])


def refresh_pending(spark: SparkSession, raw_root: str, lk: Lake) -> None:
    """Bring silver and gold up to date with every delivery in bronze sales.

    Only stores with lines in deliveries that some table doesn't include yet are
    refreshed, whichever run loaded them. Tables that a stopped run left
    incomplete are built again."""
    loaded, sales_states = loaded_deliveries(spark, lk), input_states(spark, "latest_sales", raw_root, lk)
    pending = pending_deliveries(spark, lk)
    if not pending:
        return
    paths = [newest_path(spark, table, lk) for table in SALES_TABLES]
    whole = all(path and lake.is_complete(spark, path) for path in paths)
    # Stores that only lost rows have no line in the delivery that took their place.
    if not whole or any(lake.replaces_others(spark, lk.path("sales"), name) for name in pending):
        run_layered_refresh(spark, raw_root, lk.root, {}, SALES_TABLES)
        return
    lines = lake.read_batches(spark, lk.path("sales"), feeds.SALES_SCHEMA, sorted(pending))
    refresh_stores(spark, raw_root, lk, [r["store_id"] for r in lines.select("store_id").distinct().collect()])
    for table in SALES_TABLES:
        path = newest_path(spark, table, lk)
        lake.mark_included(spark, path, loaded)
        states = sales_states if table == "latest_sales" else input_states(spark, table, raw_root, lk)
        lake.mark_inputs(spark, path, states)


def table_sizes(spark: SparkSession, lake_root: str) -> DataFrame:
    """``table_name, rows`` for every layered table, counted from storage.

    The counts run as one Spark job per table; only the nine counts reach
    the driver."""
    lk = Lake(lake_root)
    parts = [
        lk.read(spark, name).select(F.lit(name).alias("table_name")) for name, _ in TABLES
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def both_sources(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """The landed feed and the newest landing files as two deliveries."""
    return {
        "sale_feed": cleaning.clean_sales(feeds.read_sale_feed(spark, raw_root)),
        "sale_csv": landing.parse_landing_lines(feeds.read_sale_csv_lines(spark, raw_root)),
    }


def layered_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build a fresh lake from the raw feeds (both sales sources) and report
    each table's size read back from storage."""
    lake_root = run_folder(spark, "lake")
    run_layered_refresh(spark, raw_root, lake_root, both_sources(spark, raw_root))
    return table_sizes(spark, lake_root)


def refresh_restart(spark: SparkSession, raw_root: str) -> DataFrame:
    """A refresh that ends after bronze, goes on, and is then repeated: every
    table has the rows of one uninterrupted run."""
    lake_root = run_folder(spark, "lake")
    deliveries = both_sources(spark, raw_root)
    run_layered_refresh(spark, raw_root, lake_root, deliveries, steps=STEPS[: STEPS.index("latest_sales")])
    run_layered_refresh(spark, raw_root, lake_root, deliveries)
    run_layered_refresh(spark, raw_root, lake_root, deliveries)
    return table_sizes(spark, lake_root)


def delivery_control_totals(spark: SparkSession, raw_root: str, total: Sequence[str] = ("net_price", "quantity_kg")) -> DataFrame:
    """Load each processing month as a delivery of its own; report its totals
    and the size of bronze sales after it."""
    lk = Lake(run_folder(spark, "lake"))
    lines = materialize(cleaning.clean_sales(feeds.read_sale_feed(spark, raw_root)).withColumn("month", F.trunc("processing_date", "month")))
    months = [r["month"] for r in lines.select("month").distinct().orderBy(F.asc_nulls_last("month")).collect()]
    report = []
    for month in months:
        rows = lines.where(F.col("month").eqNullSafe(F.lit(month))).drop("month")
        totals = append_sales(rows, lk, f"month-{month or 'unknown'}", total)
        report.append((month, totals.rows, *totals.sums.values(), lk.read(spark, "sales").count()))
    sums = ", ".join(f"{c} double" for c in total)
    return spark.createDataFrame(report, f"month date, rows long, {sums}, table_rows long")


def computed_rows(df: DataFrame) -> int:
    """The number of rows, with every column of each computed: a plain count
    would let Spark skip the columns."""
    return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns))).first()[0]


def noop_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Execute every step's plan in full without writing anything, and return
    each step's row count."""
    feed, landed = both_sources(spark, raw_root).values()
    bronze_sales = feed.unionByName(landed)
    products = cleaning.clean_products(feeds.read_product_feed(spark, raw_root))
    # Intermediates that several steps read are cached (not written), so each
    # is computed once; a lost cached block is recomputed from its lineage.
    latest = dedupe.latest_versions(bronze_sales).persist(StorageLevel.MEMORY_AND_DISK)
    history = sales.customer_products(latest).persist(StorageLevel.MEMORY_AND_DISK)
    per_store = sales.store_products(latest).persist(StorageLevel.MEMORY_AND_DISK)
    steps = {
        "categories": cleaning.clean_categories(feeds.read_category_feed(spark, raw_root)),
        "customers": cleaning.clean_customers(feeds.read_customer_feed(spark, raw_root)),
        "products": products,
        "sales": bronze_sales,
        "latest_sales": latest,
        "customer_products": history,
        "store_products": per_store,
        "product_metrics": sales.product_metrics(per_store, products),
        "recommendations": recommend.recommend(history, per_store, products),
    }
    counts = [(name, computed_rows(df)) for name, df in steps.items()]
    for cached in (per_store, history, latest):
        cached.unpersist()
    return spark.createDataFrame(counts, "table_name string, rows long")


# ------------------------------------------------- single jobs, read back


def _fresh_lake(spark: SparkSession) -> Lake:
    return Lake(run_folder(spark, "lake"))


def categories_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Replace bronze categories from the raw feed; return the stored rows."""
    lk = _fresh_lake(spark)
    ingest_categories(spark, raw_root, lk)
    return lk.read(spark, "categories")


def customers_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Replace bronze customers from the raw register; return the stored rows."""
    lk = _fresh_lake(spark)
    ingest_customers(spark, raw_root, lk)
    return lk.read(spark, "customers")


def products_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Replace bronze products from the raw catalogue; return the stored rows."""
    lk = _fresh_lake(spark)
    ingest_products(spark, raw_root, lk)
    return lk.read(spark, "products")


def sales_feed_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load the landed sale feed into bronze sales; return the stored rows."""
    lk = _fresh_lake(spark)
    append_sales(cleaning.clean_sales(feeds.read_sale_feed(spark, raw_root)), lk, "sale_feed")
    return lk.read(spark, "sales")


def landing_files_job(spark: SparkSession, landing_path: str) -> DataFrame:
    """Load every landing CSV file under ``landing_path`` into bronze sales;
    return the stored rows."""
    lk = _fresh_lake(spark)
    append_sales(landing.read_landing_csv(spark, landing_path), lk, "landing")
    return lk.read(spark, "sales")


def _latest(spark: SparkSession, raw_root: str) -> DataFrame:
    return dedupe.latest_versions(cleaning.clean_sales(feeds.read_sale_feed(spark, raw_root)))


def latest_sales_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Replace silver latest sales; return the stored rows."""
    lk = _fresh_lake(spark)
    write_latest_sales(core.bronze_sales(spark, raw_root), lk)
    return lk.read(spark, "latest_sales")


def customer_products_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Replace silver customer products; return the stored rows."""
    lk = _fresh_lake(spark)
    lake.overwrite_partitioned(sales.customer_products(_latest(spark, raw_root)), lk.path("customer_products"), ["store_id"])
    return lk.read(spark, "customer_products")


def store_products_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Replace silver store products, one file per store; return the stored rows."""
    lk = _fresh_lake(spark)
    per_store = sales.store_products(_latest(spark, raw_root))
    lake.overwrite_partitioned(per_store, lk.path("store_products"), ["store_id"], one_file_per_partition=True)
    return lk.read(spark, "store_products")


def product_metrics_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write a new generation of product metrics; return the stored rows."""
    lk = _fresh_lake(spark)
    products = cleaning.clean_products(feeds.read_product_feed(spark, raw_root))
    metrics = sales.product_metrics(sales.store_products(_latest(spark, raw_root)), products)
    lake.write_generation(metrics, lk.path("product_metrics"), lake.generation_stamp())
    return lk.read(spark, "product_metrics")


def recommendations_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write a new generation of recommendations by store; return the stored rows."""
    lk = _fresh_lake(spark)
    lists = core.recommendations(spark, raw_root)
    lake.write_generation(lists, lk.path("recommendations"), lake.generation_stamp(), partition_by=["store_id"])
    return lk.read(spark, "recommendations")


def quarantine_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load valid sale lines into bronze sales and the others, with the checks
    they fail, into the quarantine table; return the rows of both."""
    lk = _fresh_lake(spark)
    checked = quality.with_reasons(cleaning.clean_sales(feeds.read_sale_feed(spark, raw_root)))
    append_sales(quality.accepted(checked), lk, "sale_feed")
    lake.append_batch(quality.quarantined(checked), lk.quarantine, "sale_feed", [])
    return lk.read_checked(spark)


# ------------------------------------------------- backfills


def backfill_processing_dates(spark: SparkSession, raw_root: str, lk: Lake, name: str, first: str, last: str) -> None:
    """Load the feed's lines processed from ``first`` to ``last`` again, in
    place of all rows of those dates; other partitions stay as they are."""
    typed = cleaning.clean_sales(feeds.read_sale_feed(spark, raw_root))
    dates = F.col("processing_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    lake.replace_in_batches(typed.where(dates), lk.path("sales"), name, SALES_PARTITIONS, dates)


def processing_date_counts(spark: SparkSession, lk: Lake) -> DataFrame:
    return lk.read(spark, "sales").groupBy("processing_date").agg(F.count(F.lit(1)).alias("rows"))


def backfill_after_double_ingest(spark: SparkSession, raw_root: str) -> DataFrame:
    """Bronze sales holding the feed twice (two deliveries), then March 2024
    loaded again: rows per processing date read back from storage."""
    lk = _fresh_lake(spark)
    typed = cleaning.clean_sales(feeds.read_sale_feed(spark, raw_root))
    for name in ("sale_feed-1", "sale_feed-2"):
        append_sales(typed, lk, name)
    backfill_processing_dates(spark, raw_root, lk, "march-again", "2024-03-01", "2024-03-31")
    return processing_date_counts(spark, lk)
