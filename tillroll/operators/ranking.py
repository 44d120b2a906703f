"""Per-group ranking and ordered collection.

``top_k`` filters on ``row_number() <= k`` with a literal ``k``, which Spark
plans as a partial ``WindowGroupLimit`` before the shuffle and a final one
after it: every map task keeps only its own top ``k`` per group, so even a
group holding a large share of the rows is cut down before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[tuple[str, str]]


def sort_columns(order: OrderSpec) -> list[Column]:
    """``[("a", "desc"), ("b", "asc")]`` → columns sorted with NULLs last."""
    cols = []
    for name, direction in order:
        c = F.col(name)
        cols.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return cols


def ranked(df: DataFrame, partition_by: Sequence[str], order: OrderSpec, rank_col: str) -> DataFrame:
    """Add a gap-free 1-based ``rank_col`` within each group."""
    w = Window.partitionBy(*partition_by).orderBy(*sort_columns(order))
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order: OrderSpec,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of every group, numbered in ``rank_col``."""
    return ranked(df, partition_by, order, rank_col).where(F.col(rank_col) <= F.lit(int(k)))


def first_per_group(df: DataFrame, partition_by: Sequence[str], order: OrderSpec) -> DataFrame:
    """Keep exactly one whole row per group: the first under ``order``."""
    marker = "__first_per_group_rank"
    return top_k(df, partition_by, order, 1, marker).drop(marker)


def ordered_values(sort_key: Column, value: Column) -> Column:
    """Aggregate giving the values of a group as an array ordered by
    ``sort_key`` (a struct compared field by field)."""
    return F.transform(
        F.sort_array(F.collect_list(F.struct(sort_key.alias("k"), value.alias("v")))),
        lambda e: e["v"],
    )
