"""Versions of table entries with the dates between which they were valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_snapshot(history: DataFrame, snapshot: DataFrame, date: str, key: str, facts: Sequence[str]) -> DataFrame:
    """``history`` after the ``snapshot`` of ``date``, which has one row per ``key``.

    An entry whose ``facts`` changed, or that is missing, ends on that date
    (``valid_to``); a changed, new or returning one starts a version then
    (``valid_from``). NULLs are equal. The same snapshot again changes nothing."""
    day = F.lit(date).cast("date")
    new = snapshot.select(F.col(key).alias("new_key"), F.struct(*facts).alias("new"))
    open_now = history.where("valid_to IS NULL").select(key, "valid_from", F.struct(*facts).alias("old"))
    both = open_now.join(new, F.col(key).eqNullSafe(F.col("new_key")), "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    # Up to two versions: the one that was open, ended unless it stays, and the one that starts.
    version = lambda name, start, end, values: F.struct(F.col(name).alias(key), start.alias("valid_from"), end.cast("date").alias("valid_to"), F.col(values).alias("values"))
    kept = F.when(F.isnotnull("old"), version(key, F.col("valid_from"), F.when(~same, day), "old"))
    begun = F.when(F.isnotnull("new") & ~same, version("new_key", day, F.lit(None), "new"))
    versions = both.select(F.explode(F.array_compact(F.array(kept, begun))).alias("v"))
    columns = [key, "valid_from", "valid_to", *facts]
    current = versions.select(f"v.{key}", "v.valid_from", "v.valid_to", *(f"v.values.{c}" for c in facts))
    return history.where("valid_to IS NOT NULL").select(*columns).unionByName(current)


def valid_on(history: DataFrame, date: str) -> DataFrame:
    """The entries as they were on ``date``."""
    day = F.lit(date).cast("date")
    return history.where((F.col("valid_from") <= day) & F.coalesce(F.col("valid_to") > day, F.lit(True)))
