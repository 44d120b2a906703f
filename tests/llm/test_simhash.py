"""SimHash groups equal those of a plain comparison of all fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from tillroll.llm.components import connected_components
from tillroll.llm.simhash import bit_majority, drop_near_duplicates, fingerprint_links, near_duplicate_groups


def plain_print(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    parts = [words[i : i + shingle] for i in range(len(words) - shingle + 1)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(nodes, linked):
    group = {n: n for n in nodes}
    find = lambda n: n if group[n] == n else find(group[n])
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                group[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_bit_majority():
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 1001, dtype=np.uint64)
    for n in (1, 2, 255, 256, 1001):
        expected = sum(1 << b for b in range(64) if sum(int(h) >> b & 1 for h in hashes[:n]) * 2 > n)
        assert bit_majority(hashes[:n]) == expected


@pytest.mark.parametrize("file_rows", [20_000, 7])
def test_links_join_what_plain_comparison_joins(spark, file_rows):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = {0, *(flip(c, rng.randint(0, 5)) for c in centres for _ in range(25))}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    found = connected_components(fingerprint_links(frame, file_rows=file_rows)).collect()
    expected = plain_groups(signed, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3)
    groups = lambda pairs: {frozenset(n for n, g in pairs if g == group) for _, group in pairs}
    assert {g for g in groups(list(expected.items())) if len(g) > 1} == groups([(r.node, r.component) for r in found])


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert connected_components(chain).select("component").distinct().count() == 1


@pytest.fixture(scope="module")
def rows():
    # Invented texts: random words, copies, and copies with one word changed.
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice(["Sun", "moon", "été", "42", "rain", "x-y"]) + str(rng.randint(0, 30)) for _ in range(n))
    long = text(400)
    texts = [long, long.upper(), long + " end", None, "", " \n", "one", "ONE", "one two", text(30), text(30), text(5000)]
    return [(i * 3 % 37, t, "src") for i, t in enumerate(texts)] + [(3, long.upper(), "src"), (None, "alone", "src")]


def test_groups_match_plain_comparison(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    prints = [plain_print(t) for _, t, _ in rows]
    groups = plain_groups(sorted(set(prints)), lambda a, b: (a ^ b).bit_count() <= 3)
    smallest = {}
    for (doc, _, _), p in zip(rows, prints):
        if doc is not None:
            smallest[groups[p]] = min(doc, smallest.get(groups[p], doc))
    expected = [(d, f"{p:016x}", smallest.get(groups[p])) for (d, _, _), p in zip(rows, prints)]
    assert sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str) == sorted(expected, key=str)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*smallest.values(), None], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0
