"""Figures and verdicts of the quality rules."""

import random
import re
from collections import Counter

from tillroll.llm.quality import COUNTS, count_text, host_rates, keep_good_documents, quality_report

DOCS = "doc_id long, text string, source string, kept int"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_match_plain_ones():
    rng = random.Random(2)
    parts = ["a", "é", "été", "#x", "|", " ", "\n", "\n\n", "\t", "\x0b", "\x1f", " ", "b b b"]
    texts = ["", " \n \n", "a a a a", "a b c a b c"] + ["".join(rng.choices(parts, k=k)) for k in range(200)]
    for text in texts:
        assert count_text(text.encode()) == plain_counts(text)


def good(n):
    return " ".join(f"word{n}x{i}" for i in range(60))


def test_hosts_are_judged_as_a_whole(spark):
    rows = [(i, good(i), "fine", 0) for i in range(40)] + [(100 + i, "short", "bad", 0) for i in range(40)]
    rows += [(200, good(200), "bad", 0), (201, "short", "small", 0), (202, good(202), "small", 0), (203, good(203), "small", 0)]
    rows += [(300, good(300), None, 0), (301, None, None, 0), (302, "", "fine", 0), (None, good(1), "fine", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    report = {r.doc_id: r for r in quality_report(docs).collect()}
    assert report[200].kept is False and report[200].base_failed is False
    assert all(report[d].kept for d in [0, 202, 203, 300, None])
    assert not any(report[d].kept for d in [100, 201, 301, 302])
    assert [report[0][c] for c in COUNTS] == plain_counts(good(0))
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, r in report.items() if r.kept}


def test_small_hosts_are_drawn_to_the_mean(spark):
    rows = [(f"h{h}", i < h) for h in range(10) for i in range(100)] + [("tiny", True)]
    rates = {r.host: r.rate for r in host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["tiny"] < 0.9 and abs(rates["h5"] - 0.05) < 0.05


def test_empty_table(spark):
    assert quality_report(spark.createDataFrame([], DOCS)).count() == 0
