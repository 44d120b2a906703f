"""Toxicity scores from weak voters.

Voters are words and word beginnings. Each says "toxic" where it occurs and
nothing elsewhere. A generative model estimates how often each is right and
how much they repeat each other, which gives every text of a sample a
probability. A linear classifier trained on these probabilities scores all
texts, also where no voter has a say.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import read_table
from tillroll.llm.samples import labelled_sample

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that serve as patterns, written with a final "*".
BEGINNINGS = (4, 5, 6)
#: Labelled texts per label that voters and classifier are fitted on.
SAMPLE = 3000
VOTERS, FEATURES, PENALTY = 300, 1000, 0.001


def terms_of(text: str, wanted: set[str] | None = None) -> set[str]:
    """Words of ``text`` and their beginnings; only those in ``wanted`` if given."""
    words = set(WORD.findall(text.lower()))
    terms = words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in BEGINNINGS))
    return terms if wanted is None else terms & wanted


def presence(texts: list[str], terms: list[str]) -> np.ndarray:
    """A row per text and a column per term, 1 where it occurs."""
    column = {term: i for i, term in enumerate(terms)}
    found = np.zeros((len(texts), len(terms)), np.float32)
    for row, text in zip(found, texts):
        row[[column[t] for t in terms_of(text, column.keys())]] = 1
    return found


def choose_terms(texts: list[str], toxic: np.ndarray) -> tuple[list[str], list[str]]:
    """Voters, which are at least ten times as common in toxic texts as in
    others and in too many of them for chance, and the terms that are most
    common in all texts."""
    bad, good = Counter(), Counter()
    for text, label in zip(texts, toxic):
        (bad if label else good).update(terms_of(text))
    n_bad, n_good = max(1, toxic.sum()), max(1, (1 - toxic).sum())
    # So many toxic texts in a row have none of all terms by luck.
    least = max(3, np.log(len(bad) + 1) / np.log(len(texts) / n_bad + 1e-9))
    lift = {t: n / n_bad / ((good[t] + 0.5) / n_good) for t, n in bad.items() if n >= least}
    voters = sorted((t for t, x in lift.items() if x >= 10), key=lambda t: (-bad[t] * np.log(lift[t]), t))[:VOTERS]
    common = sorted((good + bad).items(), key=lambda x: (-x[1], x[0]))[: FEATURES - len(voters)]
    return voters, [t for t, _ in common]


def label_probabilities(votes: np.ndarray, start: np.ndarray, rounds: int = 20, counts: np.ndarray | None = None) -> np.ndarray:
    """Probability that each text is toxic, given the votes.

    Expectation maximisation from the probabilities ``start``, over how often
    each voter speaks up in toxic and in other texts. Silence is no evidence,
    since most voters know one language only. A voter whose votes correlate
    with others' within the two groups counts for less: its weight is one over
    the sum of its squared correlations, its own included. ``counts`` says how
    many texts each one stands for.
    """
    toxic, spoken = start.astype(np.float32), votes.any(1)
    counts = np.ones(len(votes), np.float32) if counts is None else counts.astype(np.float32)
    for _ in range(rounds if votes.size else 0):
        groups = np.stack(((1 - toxic) * counts, toxic * counts))
        rates = (groups @ votes + 0.5) / (groups.sum(1)[:, None] + 1)
        rest = votes - ((1 - toxic)[:, None] * rates[0] + toxic[:, None] * rates[1]).astype(np.float32)
        spread = (rest * counts[:, None]).T @ rest / counts.sum()
        scale = np.sqrt(np.diag(spread)) + 1e-9
        weight = 1 / np.maximum(1, ((spread / np.outer(scale, scale)) ** 2).sum(1))
        share = np.average(toxic, weights=counts)
        prior = np.log((share + 1e-3) / (1 - share + 1e-3))
        silent = np.average(toxic[~spoken], weights=counts[~spoken]) if not spoken.all() else 0.0
        toxic = np.where(spoken, sigmoid(prior + votes @ (weight * np.log(rates[1] / rates[0]))), silent).astype(np.float32)
    return toxic


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        return float(sigmoid(np.float64(self.bias + sum(self.weights[t] for t in sorted(terms_of(text or "", self.weights.keys()))))))


def train(rows: list[tuple[str, int]], steps: int = 400, known: dict[int, int] | None = None) -> ToxicityModel:
    """Fit voters, their reliability and the classifier on (text, label) rows.

    ``known`` has the number of all texts by label, of which the rows are a
    sample; rows are weighted to restore these frequencies.
    A tenth as many empty texts are added as not toxic, so that a text without
    known terms scores low."""
    sizes = Counter(y for _, y in rows)
    counts = np.array([known[y] / sizes[y] if known else 1.0 for _, y in rows])
    counts = np.append(counts / counts.mean() if rows else counts, np.ones(len(rows) // 10)).astype(np.float32)
    rows = rows + [("", 0)] * (len(rows) // 10)
    texts, labels = [t for t, _ in rows], np.array([y for _, y in rows], np.float32)
    if not labels.any():
        return ToxicityModel({}, -5.0)
    voters, common = choose_terms(texts, labels)
    target = label_probabilities(presence(texts, voters), labels, counts=counts)
    terms = sorted({*voters, *common})
    found = presence(texts, terms)
    weights, speed = np.zeros(len(terms), np.float32), np.full(len(terms), 1e-6, np.float32)
    bias, bias_speed = 0.0, 1e-6
    # Common words have to earn their weight; else they explain single texts by luck.
    penalty = np.where(np.isin(terms, voters), 1e-5, PENALTY).astype(np.float32)
    for _ in range(steps):
        error = (counts * (sigmoid(found @ weights + bias) - target)).astype(np.float32)
        slope, bias_slope = error @ found / len(rows) + penalty * weights, float(error.mean())
        speed, bias_speed = speed + slope**2, bias_speed + bias_slope**2
        weights -= (0.3 * slope / np.sqrt(speed)).astype(np.float32)
        bias -= 0.3 * bias_slope / bias_speed**0.5
    return ToxicityModel(dict(zip(terms, weights.tolist())), bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1) for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; the documents of up to ``sample``
    rows per label are used to fit the model, weighted by how common each label is. Null and empty texts get the
    score of a text without any known term.
    """
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    rows = texts.join(labelled_sample(labels, "doc_id", "toxic", sample), "doc_id").select("text", "toxic")
    known = {r["toxic"]: r["count"] for r in labels.select("doc_id", "toxic").dropna().groupBy("toxic").count().collect()}
    model = train([tuple(row) for row in rows.toLocalIterator()], known=known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    scored = docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw a quarter of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return score_toxicity(docs, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
