"""From raw documents to a training mixture.

Each stage takes ``(spark, docs, root)`` and returns documents; its result is
stored before the next stage reads it, so a stage can be repeated alone.
``root`` is the folder with the tables ``documents``, ``benchmark`` and
``labels``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontaminate import remove_benchmark_passages
from tillroll.llm.frames import read_table
from tillroll.llm.line_templates import drop_boilerplate
from tillroll.llm.mixing import TARGETS, label_domains, mix_documents
from tillroll.llm.quality import keep_good_documents
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.sources.workspace import materialize


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the present text."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop poor documents and all of poor hosts."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that earlier documents have."""
    return _counted(drop_boilerplate(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _counted(remove_benchmark_passages(docs, read_table(spark, root, "benchmark")))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give each document the ``rate`` at which training should draw it; those
    that it should never draw go."""
    labels = label_domains(read_table(spark, root, "labels"))
    return mix_documents(docs, labels, TARGETS).where("rate > 0").drop("copies")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mixture of the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
