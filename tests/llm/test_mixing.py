"""Rates meet the targets and are the least-squares ones."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.mixing import fit_rates, mix_documents

DOCS = "doc_id long, text string, rate string, terms int, words string, label string"


def least_miss(matrix, wanted):
    """Distance to the targets after many plain projected-gradient steps."""
    rates = np.ones(matrix.shape[1])
    size = 1 / np.linalg.norm(matrix @ matrix.T, 2)
    for _ in range(20_000):
        rates = np.maximum(0, rates - size * matrix.T @ (matrix @ rates - wanted))
    return np.linalg.norm(matrix @ rates - wanted)


@pytest.mark.parametrize("targets", [[0.6, 0.3, 0.1], [0.9, 0.1, 0.0], [0.05, 0.05, 0.9]])
def test_rates_are_as_close_to_targets_as_possible(spark, targets):
    rng = np.random.default_rng(1)
    shares = rng.dirichlet([0.3, 0.3, 0.3], 500)
    rows = [(int(n), [float(x) for x in p]) for n, p in zip(rng.integers(0, 900, 500), shares)]
    docs = spark.createDataFrame(rows, "tokens int, shares array<double>")
    rates = np.array([r.rate for r in docs.select(fit_rates(docs, targets).alias("rate")).collect()])
    matrix = (np.array([n for n, _ in rows])[:, None] * shares).T
    largest = int(np.argmax(targets))
    wanted = np.array(targets) / targets[largest] * matrix[largest].sum()
    assert (rates >= 0).all()
    assert np.linalg.norm(matrix @ rates - wanted) <= least_miss(matrix, wanted) + 0.001 * wanted.sum()


def test_mix_of_labelled_texts(spark):
    # Invented texts: each domain has its own words.
    rng = random.Random(6)
    domain = lambda i: ["news", "shop"][i % 4 == 0]
    text = lambda i: " ".join(f"{domain(i)}{rng.randint(0, 20)}" for _ in range(rng.randint(5, 60)))
    rows = [(i, text(i), "r", 1, "w", "l") for i in range(400)] + [(500, None, None, None, None, None), (501, "", None, 1, "", ""), (None, "news1 news2", "", 1, "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, domain(i)) for i in range(0, 400, 3)] + [(None, "news"), (7, None), (900, "shop")], "doc_id long, domain string")
    mixed = mix_documents(docs, labels, {"news": 0.5, "shop": 0.5})
    assert set(docs.columns) < set(mixed.columns) and mixed.count() == len(rows)
    found = mixed.collect()
    used = {d: sum(r.tokens * r.rate for r in found if r.doc_id is not None and r.doc_id < 400 and domain(r.doc_id) == d) for d in ("news", "shop")}
    assert abs(used["news"] / sum(used.values()) - 0.5) < 0.05
    assert all(abs(r.copies - r.rate) < 1 for r in found)
    assert {r.tokens for r in found if r.doc_id in (500, 501)} == {0}


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None, None)], DOCS)
    labels = spark.createDataFrame([], "doc_id long, domain string")
    assert mix_documents(docs, labels, {"a": 0.5, "b": 0.5}).select(F.round("rate", 6)).first()[0] == 1
    assert mix_documents(docs.limit(0), labels, {"a": 0.5, "b": 0.5}).count() == 0
