"""Quality rules for documents and for the hosts they come from.

A host whose documents keep failing the rules is judged as a whole, so that
its remaining documents go too. Hosts with few documents have unreliable
failure rates; these are drawn towards the rate of all hosts by a beta prior
that is fitted to the hosts themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, read_table
from tillroll.sources.workspace import materialize

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
#: Bytes that don't begin a character, in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Limits:
    """Bounds of the rules; rates are per word."""

    least_words: int = 50
    repeated: float = 0.5
    symbols: float = 0.25
    #: Share of failing documents, after shrinkage, from which a host is rejected.
    host_failures: float = 0.5


def count_text(text: bytes) -> list[int]:
    """The figures named in ``COUNTS`` of one text.

    Words are split at ASCII blanks. A repeated line has a word and equals an
    earlier one; a repeated word is in three words that occur twice or more.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated, past = 0, 0
    if len(times := Counter(windows)) < len(windows):
        for start, window in enumerate(windows):
            if times[window] > 1:
                repeated += start + 3 - max(start, past)
                past = start + 3
    return [
        len(words),
        len(text.translate(None, BLANKS + CONTINUED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    ]


def with_counts(docs: DataFrame, name: str = "counts") -> DataFrame:
    """``docs`` with a struct of the figures of ``text``; null has none of anything."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            figures = zip(*(count_text(t.as_py() or b"") for t in texts)) if len(texts) else [()] * len(COUNTS)
            at = batch.schema.get_field_index(name)
            field = batch.schema.field(at)
            structs = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in figures], fields=list(field.type))
            yield batch.set_column(at, field, structs)

    empty = docs.withColumn(name, F.struct(*(F.lit(0).cast("long").alias(c) for c in COUNTS)))
    return empty.mapInArrow(run, empty.schema)


def base_failed(limits: Limits, counts: str = "counts") -> Column:
    """Too short, or too much of it repeated."""
    words, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (words < limits.least_words) | (repeated > limits.repeated * words)


def any_failed(limits: Limits, counts: str = "counts") -> Column:
    """Fails a base rule, or has too many symbols."""
    symbols = F.col(f"{counts}.n_symbols") > limits.symbols * F.col(f"{counts}.n_words")
    return base_failed(limits, counts) | symbols


def host_rates(failures: DataFrame) -> DataFrame:
    """``host`` and its shrunk failure ``rate``, from ``host`` and ``failed`` per document.

    The prior's mean is the mean rate of the hosts; its strength follows from
    how much more the rates vary than equal hosts' would (method of moments).
    Documents without a host are left out.
    """
    hosts = materialize(
        failures.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    )
    rate = F.col("bad") / F.col("n")
    mean, spread, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    alike = 0.001
    if mean and 0 < mean < 1 and chance < 1:
        alike = min(0.999, max(alike, (spread / (mean * (1 - mean)) - chance) / (1 - chance)))
    weight = 1 / alike - 1
    return hosts.select("host", ((F.col("bad") + weight * (mean or 0.0)) / (F.col("n") + weight)).alias("rate"))


def _judged(docs: DataFrame, host: str, limits: Limits, counts: str, verdict: str) -> DataFrame:
    counted = with_counts(docs, counts)
    failures = counted.select(F.col(host).alias("host"), any_failed(limits, counts).alias("failed"))
    bad = materialize(host_rates(failures).where(F.col("rate") > limits.host_failures).select(F.col("host").alias(verdict)))
    joined = counted.join(bad, F.col(host) == F.col(verdict), "left")
    return joined.withColumn(verdict, F.isnull(verdict) & ~any_failed(limits, counts))


def quality_report(docs: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """One row per document: its figures, ``base_failed`` and ``kept``.

    A document is kept if it passes all rules and its host isn't rejected; one
    without a host is judged by its text alone. Null and empty texts fail.
    """
    judged = _judged(docs.select("doc_id", "text", F.col(host).alias("host")), "host", limits, "counts", "kept")
    return judged.select("doc_id", "counts.*", base_failed(limits).alias("base_failed"), "kept")


def keep_good_documents(docs: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_report` keeps, with all columns."""
    counts, verdict = free_name(docs, "counts"), free_name(docs, "kept")
    return _judged(docs, host, limits, counts, verdict).where(verdict).select(docs.columns)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Figures and verdict of every document."""
    return quality_report(read_table(spark, root, "documents"))
