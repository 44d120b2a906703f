"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.workspace import materialize

#: Parts that the hash of a key falls into.
PARTS = 1 << 40


def labelled_sample(labels: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """``key`` and ``label`` of up to ``per_label`` rows of each label.

    Rows are chosen by a hash of the key; those without a key or label are left
    out. Each label is first thinned to about twice the wanted rows, so that
    few are ranked whatever the input. The result is small and stored, so a
    join with it doesn't move the other side.
    """
    keys = labels.select(key, label).dropna().withColumn("part", F.pmod(F.xxhash64(key), F.lit(PARTS)))
    counts = materialize(keys.groupBy(label).agg((F.lit(2.0 * per_label + 50) * PARTS / F.count("*")).alias("below")))
    few = keys.join(counts, label).where("part < below").distinct()
    place = F.row_number().over(Window.partitionBy(label).orderBy("part", key))
    return materialize(few.withColumn("place", place).where(F.col("place") <= per_label).select(key, label))
