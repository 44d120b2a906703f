"""The trained text models are right on texts they have not seen."""

import random

import numpy as np

from tillroll.llm.language import UNKNOWN, has_letter, identify_languages
from tillroll.llm.samples import labelled_sample
from tillroll.llm.toxicity import label_probabilities, score_toxicity

# Invented languages: each has its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "ein", "ver"], "cc": ["éau", "oué", "çon", "elle"]}
LABELLED = "doc_id long, text string, lang string, toxic int, score string"


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, rng.randint(3, 80)), lang, 0, None) for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(1000, "kalo", None, 0, None), (1001, None, "aa", 0, None), (1002, "", "aa", 0, None), (1003, "12 + 3 = \U0001f600", "aa", 0, None), (None, "kalo", "aa", 0, None)]
    docs = spark.createDataFrame(rows, LABELLED)
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id % 3 > 0"), 100).collect()}
    unseen = [(lang, found[i].lang_pred) for i, _, lang, _, _ in rows[:300] if i % 3 == 0]
    assert np.mean([a == b for a, b in unseen]) > 0.97
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["aa", UNKNOWN, UNKNOWN, UNKNOWN]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_of_unseen_texts(spark):
    # Insults invented for the test: two words and one stem with many endings.
    rng = random.Random(2)
    rows = []
    for i in range(900):
        words, toxic = prose(rng, "aa", rng.randint(30, 90)).split(), int(i % 6 == 0)
        for _ in range(toxic * rng.randint(1, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(["grobian", "Trottel", "fiesling" + rng.choice(SYLLABLES["bb"])]))
        rows.append((i, " ".join(words), "aa", toxic, None))
    rows += [(1000, None, "aa", 1, None), (1001, "", "aa", None, None), (None, "grobian", None, 1, None)]
    docs = spark.createDataFrame(rows, LABELLED)
    found = {r.doc_id: r for r in score_toxicity(docs, docs.where("doc_id % 5 > 0")).collect()}
    held_out = [(toxic, found[i].predicted) for i, _, _, toxic, _ in rows[:900] if i % 5 == 0]
    assert np.mean([a == b for a, b in held_out]) > 0.97
    assert found[1000].predicted == found[1001].predicted == 0


def test_sampling_keeps_label_frequencies(spark):
    # An invented word that is in most toxic texts, but in as many others.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        toxic = int(i % 20 == 0)
        weak = rng.random() < (0.8 if toxic else 0.05)
        rows.append((i, prose(rng, "aa", 20) + " grobian" * weak, "aa", toxic, None))
    docs = spark.createDataFrame(rows, LABELLED)
    means = [score_toxicity(docs, docs, sample=n).agg({"score": "avg"}).first()[0] for n in (3000, 150)]
    assert abs(means[0] - means[1]) < 0.03


def test_repeated_voters_count_once():
    rng = np.random.default_rng(0)
    truth = (rng.random(2000) < 0.3).astype(np.float32)
    vote = lambda right, wrong: np.where(truth == 1, rng.random(2000) < right, rng.random(2000) < wrong).astype(np.float32)
    noisy, good = vote(0.5, 0.2), [vote(0.7, 0.02) for _ in range(4)]
    once, often = (label_probabilities(np.stack([*good, *[noisy] * n], 1), truth) for n in (1, 10))
    assert np.abs(once - often).mean() < 0.01
    assert (once[np.any(good, 0)] > 0.5).mean() > 0.95


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None)], LABELLED)
    assert identify_languages(docs, docs).collect()[0].lang_pred == UNKNOWN
    assert score_toxicity(docs, docs).collect()[0].predicted == 0
    assert identify_languages(docs.limit(0), docs).count() == score_toxicity(docs.limit(0), docs).count() == 0


def test_sample_is_bounded_per_label(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 990, 'a', if(id < 995, 'b', null)) AS label", "id AS place")
    sizes = {r.label: r["count"] for r in labelled_sample(rows, "id", "label", 20).groupBy("label").count().collect()}
    assert sizes == {"a": 20, "b": 5}


def test_number_signs_are_no_letters():
    assert not any(map(has_letter, ["", "½ ² ① Ⅷ", "12_3.", "😀"])) and all(map(has_letter, ["½a", "字", "é", "ª"]))
