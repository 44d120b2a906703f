"""Recurring lines go from all documents but the first; other text stays."""

import time

from tillroll.llm.line_templates import boilerplate_report, drop_boilerplate

DOCS = "doc_id long, text string, own string, dropped string"
# Invented boilerplate with a number, and with a name in the middle.
COOKIES = "We use 17 cookies on this site today"
ORDER = "Dear customer thank you for your order from the shop of {} and see you again very soon"


def test_templates_across_documents(spark):
    rows = [
        (1, f"First text here is mine alone\n{COOKIES}\nshort line", "a", None),
        (2, f"{COOKIES.replace('17', '9,000')}\nSecond text\nshort line\nSecond text", "a", None),
        (3, ORDER.format("Ann Lee"), None, "x"),
        (4, f"{ORDER.format('Bob Ray')}\nkeep this", None, "x"),
        (5, ORDER.format("Bob Ray").replace("Dear", "Hi"), None, "x"),
        (6, "one two three four five six\none two three four five six", None, "x"),
        (7, None, None, None),
        (8, "", None, None),
        (None, f"no id\n{COOKIES}", None, None),
    ]
    docs = spark.createDataFrame(rows + [rows[0]], DOCS)
    clean = drop_boilerplate(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.count() == len(rows) + 1
    untouched = {d: t for d, t, _, _ in rows if d in (1, 3, 5, 6, 7, 8)}
    assert texts == untouched | {2: "Second text\nshort line\nSecond text", 4: "keep this", None: "no id"}
    report = {r.doc_id: (r.n_lines, r.n_dropped) for r in boilerplate_report(docs).collect()}
    assert report[2] == (4, 1) and report[7] == (0, 0) and report[1] == (3, 0)


def test_many_lines_and_first_and_last(spark):
    lines = [f"line with letters {chr(97 + i % 26)}{chr(97 + i // 26 % 26)} {chr(97 + i // 676)} number" for i in range(3000)]
    rows = [(1, "\n".join(lines[::2]), "", ""), (2, "\n".join(lines), "", "")]
    texts = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert texts == {1: rows[0][1], 2: "\n".join(lines[1::2])}


def test_edits_spare_only_their_sentences(spark):
    # Invented sentences of seven words, the first one short.
    names = "ash bay cod dew elm fir gum hay ivy jay kit log".split()
    said = ["Oh no.", *(f"The {a} went with {a} to {b}." for a, b in zip(names, names[::-1]))]
    edited = [*said[:3], "An own sentence was put in here.", *said[4:9], "One more stands at this place instead.", *said[10:]]
    rows = [(1, " ".join(said), "", ""), (2, f"top\n{' '.join(edited)}\nend", "", ""), (3, " ".join(said), "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    report = {r.doc_id: (r.text, r.n_dropped) for r in boilerplate_report(docs).collect()}
    assert report == {1: (rows[0][1], 0), 2: (f"top\n{edited[3]} {edited[9]}\nend", 0), 3: ("", 1)}


def test_rows_of_numbers_are_not_templates(spark):
    # Invented table rows; only the last one is the same in both documents.
    wide = "Sales in the north region total " + " ".join("{}" for _ in range(12))
    table = lambda k: "\n".join([f"{k} 2 3 4 5", f"| {k} | 7 | 8 | 9 |", wide.format(*range(k, k + 8), 1, 2, 3, 4).replace("total", f"sum{k}"), "6 7 8 9 10"])
    rows = [(1, table(1), "", ""), (2, table(50), "", "")]
    texts = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert texts == {1: table(1), 2: table(50).removesuffix("\n6 7 8 9 10")}


def test_empty_table(spark):
    assert drop_boilerplate(spark.createDataFrame([], DOCS)).count() == 0


def test_very_long_words(spark):
    # Made-up encoded data, which has no blanks.
    data = "4f" * 500_000
    rows = [(i, f"{data}{i}\n{COOKIES}\n{data} {data} and {i}", "", "") for i in (1, 2)]
    start = time.monotonic()
    texts = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert texts == {1: rows[0][1], 2: rows[1][1].replace(f"{COOKIES}\n", "")} and time.monotonic() - start < 60
