"""Phrases and scores equal those of plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter

from tillroll.llm.collocations import collocations

DOCS = "rank string, text string, lang string, doc_id long"


def plain_collocations(rows, longest, least, best):
    counts, words, result = Counter(), Counter(), []
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1))
    frequent = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    inside = lambda p, q: len(q) > len(p) and p[0] == q[0] and any(q[i : i + len(p) - 1] == p[1:] for i in range(1, len(q)))
    for lang in words:
        scored = []
        for p, a in frequent.items():
            if p[0] == lang and not any(b >= a and inside(p, q) for q, b in frequent.items()):
                parts = [(counts[p[:k]], counts[(lang, *p[k:])]) for k in range(2, len(p))]
                score, cut = min((1000 * a * words[lang] // (left * right), i) for i, (left, right) in enumerate(parts))
                scored.append((-score, -a, " ".join(p[1:]).encode(), *parts[cut]))
        result += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best])]
    return result


def test_equals_plain_counting(spark):
    draw = random.Random(2)
    vocabulary = ["Ab", "ab", "c", "Éa", "éa", "x y", "d-e", "\U0001f600", "f", "g"]
    text = lambda: "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " \x0b"]) for _ in range(draw.randrange(60)))
    rows = [("x", text() + draw.choice(["", "New York City hall", "New York"]), draw.choice(["en", "de", None]), i) for i in range(5000)]
    rows += [("x", None, "en", 1), ("x", "", None, 2), ("x", "...", "zz", 3), ("x", "c " * 20_000, "en", 4), ("x", "w" * 100_000, "en", 5)]
    for longest, least, best in ((5, 300, 2000), (3, 100, 7)):
        found = collocations(spark.createDataFrame(rows, DOCS).repartition(1), longest, least, best).collect()
        assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, longest, least, best))


def test_counts_beyond_64_bits(spark):
    rows = [("x", "a b " * 300_000, "en", 1)] * 8
    found = {r.phrase: r for r in collocations(spark.createDataFrame(rows, DOCS), 2).collect()}
    # 1000 * a * n is above 10 ** 16 here and the division exact.
    assert found["a b"].score == 1000 * found["a b"].a * found["a b"].n // (found["a b"].l * found["a b"].r)


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([("x", "a b", "en", 1)], DOCS)).count() == 0
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
