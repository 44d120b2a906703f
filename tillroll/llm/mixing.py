"""Mix documents so that domains reach target shares of all tokens.

A document has no single domain: a classifier trained on a table of labels
gives it a probability of each. The mixture is a rate per document, how often
it is used in training. Least squares over all documents finds rates for which
the expected tokens of every domain match the targets. Each step of it sums a
few figures over the documents; rates are never collected.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, read_table
from tillroll.llm.samples import labelled_sample
from tillroll.sources.workspace import materialize

#: Labelled documents per domain that the classifier is fitted on.
SAMPLE = 1500
BUCKETS = 1 << 14
#: Target shares by domain of the labels table.
TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}
#: Part of all tokens that a domain may be off, and the pull of rates towards 1.
TOLERANCE, EASE = 1e-6, 1e-5


def _words(text: str) -> Column:
    blank = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\n\t\r", "   ")
    return F.array_remove(F.split(blank, " "), "")


def _featured(docs: DataFrame, words: str, features: str) -> DataFrame:
    """Hashed presence of words and of their last three characters."""
    terms = free_name(docs, "terms")
    once = free_name(docs, "once")
    docs = docs.withColumn(once, F.array_distinct(words))
    ends = F.array_distinct(F.transform(once, lambda w: F.concat(F.lit("*"), F.right(w, F.lit(3)))))
    hashing = HashingTF(inputCol=terms, outputCol=features, numFeatures=BUCKETS, binary=True)
    return hashing.transform(docs.withColumn(terms, F.concat(once, ends))).drop(terms, once)


def with_domains(docs: DataFrame, labels: DataFrame, domains: list[str], tokens: str, shares: str) -> DataFrame:
    """``docs`` with its number of words and the probabilities of ``domains``.

    ``labels`` has ``doc_id`` and ``domain``. A domain without a labelled
    document has probability 0; if no document is labelled, all are equal.
    """
    counted = docs.withColumn(tokens, _words("text"))
    known = {r["domain"]: r["count"] for r in labels.where(F.col("domain").isin(domains)).groupBy("domain").count().collect()}
    chosen = labelled_sample(labels.where(F.col("domain").isin(domains)), "doc_id", "domain", SAMPLE)
    sample = _featured(docs.select("doc_id", "text").join(chosen, "doc_id").withColumn("words", _words("text")), "words", "features")
    sizes = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
    if len(sizes) < 2:
        fixed = [float(d in sizes) if sizes else 1 / len(domains) for d in domains]
        return counted.withColumn(shares, F.array(*map(F.lit, fixed))).withColumn(tokens, F.size(tokens))
    # Weights restore the frequencies that sampling has evened out.
    found = sorted(sizes)
    case = lambda value: reduce(lambda rest, d: F.when(F.col("domain") == d, F.lit(value(d))).otherwise(rest), found, F.lit(None))
    sample = sample.withColumn("label", case(lambda d: float(found.index(d)))).withColumn("weight", case(lambda d: known[d] / sizes[d]))
    regression = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=50, weightCol="weight")
    model = regression.fit(materialize(sample.select("features", "label", "weight")))
    features, raw, label = (free_name(counted, name) for name in ("features", "raw", "label"))
    model.setFeaturesCol(features).setProbabilityCol(shares).setRawPredictionCol(raw).setPredictionCol(label)
    scored = model.transform(_featured(counted, tokens, features)).drop(features, raw, label)
    each = vector_to_array(shares)
    ordered = F.array(*(each[found.index(d)] if d in sizes else F.lit(0.0) for d in domains))
    return scored.withColumn(shares, ordered).withColumn(tokens, F.size(tokens))


def fit_rates(docs: DataFrame, targets: list[float], tokens: str = "tokens", shares: str = "shares") -> Column:
    """The rate of each document, as an expression of its ``shares``.

    Least squares of the domains' misses, with a slight pull of all rates
    towards 1, which makes the answer unique. A rate is then 1 moved against
    the gradient of the misses and, if negative, projected to 0. One pull per
    domain describes the gradient; Newton steps fit these few numbers, each
    from sums over all documents. The domain with the largest target keeps its
    tokens.
    """
    k = len(targets)
    share = [F.col(shares)[i] for i in range(k)]
    largest = int(np.argmax(targets))

    def rate(pulls: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), F.lit(1.0) - sum(s * float(p) for s, p in zip(share, pulls)))

    def sums(pulls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        used = F.when(rate(pulls) > 0, F.col(tokens)).otherwise(0)
        totals = [F.sum(F.col(tokens) * rate(pulls) * s) for s in share]
        row = docs.agg(*totals, *(F.sum(used * a * b) for a in share for b in share)).first()
        row = np.array([x or 0.0 for x in row])
        return row[:k], row[k:].reshape(k, k)

    pulls = np.zeros(k)
    totals, slopes = sums(pulls)
    wanted = np.array(targets) / targets[largest] * totals[largest]
    ease = EASE * max(1.0, wanted.sum())
    miss = totals - wanted
    while np.abs(miss).max() > TOLERANCE * wanted.sum():
        step = np.linalg.solve(slopes + ease * np.eye(k), miss)
        size = 1.0
        while size > 1e-3:
            totals, slopes = sums(pulls + size * step)
            new = totals - wanted - ease * (pulls + size * step)
            if np.linalg.norm(new) < np.linalg.norm(miss):
                break
            size /= 2
        else:
            break
        pulls, miss = pulls + size * step, new
    return rate(pulls)


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``tokens``, ``shares`` of the domains, ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down by a hash of the row, so that its
    mean is the rate. Columns of ``docs`` with one of these names are replaced;
    ``keep`` limits the others. Null and empty texts have no tokens.
    """
    added = {"tokens", "shares", "rate", "copies"}
    kept = [c for c in (keep or docs.columns) if c.lower() not in added]
    rows = docs.select([c for c in docs.columns if c.lower() not in added])
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    scored = with_domains(rows, labels, list(targets), "tokens", "shares").withColumn("rate", chance)
    stored = materialize(scored.select(*kept, "tokens", "shares", "rate"))
    rate = fit_rates(stored, list(targets.values()))
    return stored.select(*kept, "tokens", "shares", rate.alias("rate"), F.floor(rate + F.col("rate")).alias("copies"))


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain``: toxic, else poor or good by its quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document for mostly good and hardly toxic text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return mix_documents(docs, label_domains(read_table(spark, root, "labels")), TARGETS, ["doc_id"])
