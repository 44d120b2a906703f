"""The pipeline keeps good documents once and takes out what it should."""

import os
import random

import corpus_pipeline


def test_pipeline(spark, scratch):
    # Invented documents; "leak" stands for a benchmark question.
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    leak, notice = text(15), text(60)
    texts = {i: f"{text(80)}\n{text(70)}" for i in range(60)}
    texts |= {100: texts[3], 101: f"{text(90)}\n{notice}", 102: f"{notice}\n{text(90)}", 103: f"{text(60)} {leak} {text(60)}", 104: "short", 105: None}
    tables = {
        "documents": ([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([(1, leak)], "item_id long, text string"),
        "labels": ([(i, int(i % 10 > 0), 0) for i in range(40)], "doc_id long, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, scratch)
        assert docs.columns == columns, name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert {i: left[i] for i in range(60)} == {i: texts[i] for i in range(60)}
    assert not {104, 105} & set(left)
    assert notice in left[101] and notice not in left[102]
    assert leak not in left[103] and len(left[103]) > 500
    mixed = corpus_pipeline.run(spark, scratch)
    assert {"rate", *columns} <= set(mixed.columns)
    assert {r.doc_id for r in mixed.collect()} >= set(range(60))
