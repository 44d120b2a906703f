"""Benchmark passages are found as a plain search finds them, and cut out."""

import random
import re

import numpy as np
import pytest

from tillroll.llm.decontaminate import contamination_report, cut_words, merge_spans, remove_benchmark_passages
from tillroll.llm.fm_index import FMIndex

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text, items, window):
    doc, hit, named = words(text), set(), set()
    for item, phrase in items:
        w = words(phrase)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i : i + window]
            for at in range(len(doc) - len(part) + 1):
                if doc[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    named.update([] if item is None else [str(item)])
    return len(doc), len(hit), sorted(named)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    runs = np.concatenate([np.append(rng.integers(1, 4, n), 0) for n in (1, 30, 2, 200, 30)]).astype(np.int32)
    index = FMIndex(runs)
    phrases = np.array([[1, 2, 3], [2, 2, 0], [3, 0, 0], [9, 1, 1], [1, 1, 1]], np.int32)
    lengths = np.array([3, 2, 1, 3, 3])
    found = {p: [] for p in range(5)}
    for p, low, high in zip(*index.search(phrases, lengths)):
        found[int(p)] = sorted(index.locate(np.arange(low, high)).tolist())
    for p, n in enumerate(lengths):
        expected = [i for i in range(len(runs) - n + 1) if (runs[i : i + n] == phrases[p, :n]).all()]
        assert found[p] == expected


@pytest.fixture(scope="module")
def texts():
    # Invented sentences over few words, so that phrases overlap and recur.
    rng = random.Random(3)
    vocabulary = ["the", "cat", "Sat", "on", "über", "mat", "42", "x"]
    sentence = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", "\n"]) for _ in range(n))
    items = [(i, sentence(n)) for i, n in enumerate([5, 7, 4, 2, 12, 0])]
    items += [(7, None), (None, "mat mat mat"), (8, items[0][1]), (8, items[0][1]), (9, "never-seen words")]
    docs = [(i, sentence(rng.randint(0, 60))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "..."), (63, items[4][1].upper()), (63, items[4][1].upper()), (None, items[1][1])]
    docs += [(64, sentence(20_000))]
    return docs, items


@pytest.mark.parametrize("pass_bytes", [1 << 20, 20])
def test_report_matches_plain_search(spark, texts, pass_bytes):
    docs, items = texts
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    report = contamination_report(frame, spark.createDataFrame(items, "item_id long, text string"), 4, pass_bytes)
    actual = sorted(((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in report.collect()), key=str)
    expected = sorted(((d or -1, *plain_search(t, items, 4)) for d, t in docs), key=str)
    assert actual == expected


def test_passages_are_cut_and_the_rest_stays(spark):
    passage = "One two three four five"
    rows = [
        (1, f"Before it. {passage}! After it.", "en", "a", 9),
        (2, "Nothing here.", None, None, None),
        (3, None, "en", "a", 0),
    ]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS marks", "2 AS spans")
    benchmark = spark.createDataFrame([(1, passage.lower())], "item_id long, text string")
    clean = remove_benchmark_passages(docs, benchmark, 3)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "Before it. ! After it.", 2: "Nothing here.", 3: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(docs, nothing).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contamination_report(one, nothing).collect()[0].n_words == 2


def test_spans():
    assert merge_spans([(5, 9), (0, 2), (2, 4), (6, 7)]) == [(0, 4), (5, 9)]
    assert cut_words("a-b c, d", [(1, 3)]) == "a-, d"
