"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (runs of three
and four bytes), and a linear softmax on it gives the language. Both are
trained together by stochastic gradient descent. A temperature fitted on rows
left out of training calibrates the scores, and with them the score below
which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import read_table
from tillroll.llm.samples import labelled_sample

UNKNOWN = "und"
BUCKETS, WIDTH = 1 << 15, 16
#: Labelled documents per language that the model is fitted on.
SAMPLE = 1000
#: ASCII letters and all other bytes from 128 up; the rest are blanks.
LETTER_BYTES = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def has_letter(text: str) -> bool:
    """Number signs such as ½ and Ⅷ are no letters."""
    return any(map(str.isalpha, text))


def subwords(text: str) -> np.ndarray:
    """Bucket of every subword, in order."""
    data = f" {text.lower()} ".encode().translate(LETTER_BYTES)
    x = np.frombuffer(b" ".join(data.split()).join((b"  ", b"  ")), np.uint8).astype(np.uint32)
    three = x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77) + x[2:] * np.uint32(0xC2B2AE3D)
    four = (three[:-1] ^ (three[1:] >> np.uint32(7))) * np.uint32(0x27D4EB2F)
    return np.concatenate((three, four)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Contribution of each subword to each language's score.
    weights: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        return self.weights[subwords(text)].mean(0)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        scores = softmax(self.logits(text) * self.temperature)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def snippet(text: str, rng: np.random.Generator) -> str:
    """The whole text or a part of it, so that short texts are learned too."""
    size = int(min(len(text), 2 ** rng.uniform(3, 13)))
    start = int(rng.integers(0, len(text) - size + 1))
    return text[start : start + size]


def train(rows: list[tuple[str, str]], epochs: int = 6, precision: float = 0.99, seed: int = 0) -> LanguageModel:
    """Fit a model on (text, language) rows; a fifth of them serve to calibrate it."""
    rows = sorted((t, lang) for t, lang in rows if lang is not None and t and has_letter(t))
    languages = sorted({lang for _, lang in rows})
    rng = np.random.default_rng(seed)
    rng.shuffle(rows)
    fit, rest = rows[len(rows) // 5 :], rows[: len(rows) // 5]
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    output = rng.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32)
    steps = epochs * len(fit)
    for step in range(steps):
        text, lang = fit[step % len(fit)]
        ids = subwords(snippet(text, rng))
        ids, times = np.unique(ids, return_counts=True)
        share = (times / times.sum()).astype(np.float32)
        mean = share @ embedding[ids]
        error = softmax(mean @ output)
        error[languages.index(lang)] -= 1
        rate = 0.5 * (1 - step / steps)
        back = output @ error
        output -= rate * np.outer(mean, error)
        # The step per embedding is scaled up, as each has a small share of the text.
        embedding[ids] -= (rate * 20) * share[:, None] * back
    model = LanguageModel(languages, embedding @ output)
    return calibrated(model, [(snippet(t, rng), lang) for t, lang in rest], precision)


def calibrated(model: LanguageModel, rows: list[tuple[str, str]], precision: float) -> LanguageModel:
    """Set the temperature with the least loss, and the lowest score from which
    at least ``precision`` of the predictions are right."""
    rows = [(t, lang) for t, lang in rows if has_letter(t)]
    if not rows:
        return model
    logits = np.stack([model.logits(t) for t, _ in rows])
    truth = np.array([model.languages.index(lang) for _, lang in rows])
    loss = lambda t: -np.log(softmax(logits * t)[np.arange(len(rows)), truth] + 1e-9).mean()
    model.temperature = float(min(2.0 ** np.arange(-4, 5, 0.25), key=loss))
    scores = softmax(logits * model.temperature)
    order = np.argsort(-scores.max(1), kind="stable")
    right = np.cumsum((scores.argmax(1) == truth)[order]) / np.arange(1, len(rows) + 1)
    good = np.flatnonzero(right >= precision)
    model.least_score = float(scores.max(1)[order[good[-1]]]) if len(good) else 1.0
    return model


def identify_languages(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``lang``; the model learns from the documents
    of up to ``sample`` rows per language. A null text and one without a letter is ``und``
    with score 0; so is every text if no row is labelled. ``accepted`` is false
    where the score is too low to be relied on.
    """
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    rows = texts.join(labelled_sample(labels, "doc_id", "lang", sample), "doc_id").select("text", "lang")
    model = train([tuple(row) for row in rows.toLocalIterator()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column("text")]
            lang, score = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())
            accepted = pa.array([x != UNKNOWN and s >= model.least_score for x, s in found], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lang, score, accepted], ["doc_id", "lang_pred", "score", "accepted"])

    columns = docs.selectExpr("cast(doc_id AS long) AS doc_id", "text")
    return columns.mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw a fifth of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
