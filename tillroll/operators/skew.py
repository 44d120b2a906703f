"""Reproducible write buckets for skewed keys, and per-file statistics.

A store can hold a large share of all lines. Giving each row a bucket
``floor(u * n / t)`` (``n`` its store's row count, ``u`` a hash of the row's
key in [0, 1)) splits every store into about ``n / t`` buckets of ``t`` rows,
and the same row always lands in the same bucket, so retries agree.
Per-store counts come from a grouped count joined back (one row per store),
never from a window that would put a hot store into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.feeds import SALE_KEY

TWO_TO_32 = float(2**32)


def key_fraction(*cols: str) -> Column:
    """``u`` in [0, 1): the first 8 hex digits of the MD5 of the key parts
    joined by ``|`` (NULL as empty text), read as an integer over 2^32."""
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(TWO_TO_32)


def with_skew_bucket(df: DataFrame, group: str, target_rows: int, key: list[str] | None = None) -> DataFrame:
    """Add ``bucket`` so each value of ``group`` splits into buckets of about
    ``target_rows`` rows."""
    counts = df.groupBy(F.col(group).alias("__group")).agg(F.count(F.lit(1)).alias("__group_rows"))
    u = key_fraction(*(key or SALE_KEY))
    return (
        df.join(counts, F.col(group).eqNullSafe(F.col("__group")))
        .withColumn("bucket", F.floor(u * F.col("__group_rows") / F.lit(int(target_rows))).cast("int"))
        .drop("__group", "__group_rows")
    )


def skew_buckets(latest: DataFrame, target_rows: int = 1000) -> DataFrame:
    """Row count of every (store, bucket)."""
    return (
        with_skew_bucket(latest, "store_id", target_rows)
        .groupBy("store_id", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def file_statistics(written: DataFrame, group: str) -> DataFrame:
    """Per value of ``group`` in a written table: rows, data files and the
    largest file's row count, counted from the files themselves."""
    per_file = written.groupBy(group, F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("file_rows")
    )
    return per_file.groupBy(group).agg(
        F.sum("file_rows").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.max("file_rows").alias("max_file_rows"),
    )
