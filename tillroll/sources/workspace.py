"""Shared working storage for intermediate results.

Intermediate tables go to the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor, so that a lost executor never takes a materialized result with
it. On a local master with no folder configured, a private temporary folder
is used instead; on a cluster that case is an error.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.lake import new_run_folder


def _current_checkpoint_dir(spark: SparkSession) -> str | None:
    option = spark.sparkContext._jsc.sc().getCheckpointDir()
    return str(option.get()) if option.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if needed."""
    sc = spark.sparkContext
    current = _current_checkpoint_dir(spark)
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return _current_checkpoint_dir(spark)


def run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    return new_run_folder(shared_dir(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in shared storage and return
    a reader of it, cutting the lineage.

    Later plans read the stored rows (with column pruning and filter
    pushdown) instead of recomputing them, and a lost executor costs a
    re-read, not a recompute. Unlike an RDD checkpoint, the rows are
    computed only once.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
