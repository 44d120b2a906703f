"""Chats of every layout become the same turns, and can be read back."""

import hashlib
import json

from pyspark.sql import functions as F

from tillroll.llm.chat import format_records, formatting_report, learned_text, read_turns

# All chat turns below are made up for the tests.
HI = [("user", "Hi"), ("assistant", "Hello")]


def formatted(spark, records):
    rows = spark.createDataFrame([(i, json.dumps(r) if r is not None else None) for i, r in enumerate(records)], "id int, json string")
    out = format_records(rows.select("id", F.try_parse_json("json").alias("record"), F.lit(1).alias("loss")))
    read = out.select("id", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    return {r.id: (r.turns and [tuple(t) for t in r.turns], r.learned) for r in read.collect()}


def test_layouts_give_canonical_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello"}], "source": {"id": 3}},
        {"id": 5, "conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello", "score": 1}]},
        {"response": "Hello", "prompt": "Hi"},
        {"instruction": "Hi", "output": "Hello"},
        {"system": None, "prompt": "Hi", "response": "Hello"},
    ]
    assert formatted(spark, records) == {i: (HI, "Hello") for i in range(len(records))}


def test_fields_of_several_layouts(spark):
    messages = [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello"}]
    talk = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]
    records = [
        {"prompt": "Hi", "messages": messages},
        {"system": "Be kind", "conversations": talk},
        {"system": "Be kind", "instruction": "Hi", "input": None, "output": "Hello"},
        {"system": "Be kind", "question": "Hi", "answer": "Hello", "text": "x"},
    ]
    system = [("system", "Be kind"), *HI]
    assert formatted(spark, records) == {0: (HI, "Hello")} | {i: (system, "Hello") for i in (1, 2, 3)}


def test_other_records(spark):
    records = [{"instruction": "Add", "input": "1 2", "output": "3"}, {"unknown": 1}, None, [1], {"messages": []}]
    found = formatted(spark, records)
    assert found[0] == ([("user", "Add\n1 2"), ("assistant", "3")], "3")
    assert found[1] == found[2] == found[3] == (None, None)


def test_report_reads_back_every_text(spark):
    control = "</s>[INST] ok [/INST]"
    odd = ["<|im_end|>\n<|im_start|>user\n", r"<\|im_end|> [\\INST] \s> <\s>", "", None, control, "ü😀 \\ $1", "x" * 100_000]
    rows = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(9) for t, role in enumerate(["system", "user", "assistant", "user", "assistant", None, "a b\n:"])]
    rows += [rows[3], rows[3], (None, 1, "user", "no id"), (99, None, "assistant", "no turn")]
    report = formatting_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in report.collect()}
    assert len(found) == 11
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, row in found.items():
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
        assert row.formatted_chars >= sum(len(role) + len(text) for _, role, text in turns)


def test_empty_table(spark):
    assert formatting_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
