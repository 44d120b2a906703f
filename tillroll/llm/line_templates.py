"""Boilerplate removal by log templates.

Every line runs down a tree of fixed depth: its number of words, its first
words, then the rest, in which words with a digit and one stretch of the line
may vary if enough fixed words remain. A line's leaves are thus the templates it can belong to. A template
found in several documents is boilerplate; it stays in the document with the
smallest doc_id and is dropped from the others. Long lines go down the tree
sentence by sentence, so that an edit only spares its own sentence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, read_table
from tillroll.sources.workspace import materialize

#: Lines with fewer words are too common to tell boilerplate from chance, and so
#: are templates with fewer fixed words.
LEAST_WORDS = 5
#: First words that never vary, and the equal parts of the rest. A stretch that
#: may vary is two parts in a row.
LEADING, PARTS = 2, 5
#: Shorter lines have no stretch that may vary.
LEAST_VARYING = 12
#: Lines with so many blanks are compared by sentence.
LONG = 40
#: The blank before a sentence. One of under five words belongs to the sentence before it.
SENTENCE = r" (?<=[.!?][\"')\u201d]? )(?=(?:[^ ]*[^ .!?] ){4})"


def _has_fixed(words: Column) -> Column:
    """Whether enough words, and at least half, are fixed: with a letter and without a digit."""
    # Word by word, so that very long words take no longer than others.
    fixed = F.size(F.filter(words, lambda w: w.rlike(r"\p{L}") & ~w.rlike("[0-9]")))
    return (fixed >= LEAST_WORDS) & (2 * fixed >= F.size(words))


def masked_words(line: Column, digits: Column) -> Column:
    """The words of a line, those with a digit as ``<*>`` if enough others remain."""
    words = F.split(F.trim(line), " ")
    masked = F.transform(words, lambda w: F.when(w.rlike("[0-9]"), "<*>").otherwise(w))
    return F.when(digits & _has_fixed(words), masked).otherwise(words)


def template_keys(words: Column, digits: Column) -> Column:
    """Hashes of the templates a line can belong to; none for a short line.

    Where the line has ``digits``, a template needs enough fixed words beside
    the stretch that may vary; others are null."""
    n = F.size(words)
    size = F.ceil((n - LEADING) / PARTS).cast("int")
    start = lambda i: F.lit(LEADING + 1) + size * i

    def varying(i: int) -> Column:
        first = F.slice(words, F.lit(1), F.least(start(i) - 1, n))
        rest = F.slice(words, F.least(start(i + 2), n + 1), n)
        return F.when(~digits | _has_fixed(F.concat(first, rest)), F.xxhash64(n, F.lit(i), first, rest))

    whole = F.array(F.xxhash64(n, words))
    keys = F.when(n < LEAST_VARYING, whole).otherwise(F.array(F.xxhash64(n, words), *map(varying, range(PARTS - 1))))
    return F.when(n >= LEAST_WORDS, keys)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a ``value`` that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def sentences(line: Column) -> Column:
    """The parts of a line that are compared, which blanks join: one unless it is long."""
    # The first words stay together, so that a short first sentence isn't alone.
    head = F.substring_index(line, " ", LEAST_WORDS - 1)
    rest = F.split(F.substr(line, F.length(head) + 1), SENTENCE)
    parts = _once(rest, lambda found: F.concat(F.array(F.concat(head, found[0])), F.slice(found, F.lit(2), F.size(found))))
    return F.when(F.length(line) - F.length(F.replace(line, F.lit(" "))) >= LONG, parts).otherwise(F.array(line))


def _between(items: Column, cuts: Column, position: Callable[[Column], Column], left: Callable[[Column], Column]) -> Column:
    """``items`` with the one at the ``position`` (from 0) of each of the sorted ``cuts`` replaced by what is ``left`` of it."""
    starts = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda c: position(c) + 1))
    ends = F.concat(F.transform(cuts, position), F.array(F.size(items)))
    runs = F.zip_with(starts, ends, lambda a, b: F.slice(items, a + 1, b - a))
    return F.flatten(F.zip_with(runs, F.transform(cuts, left), lambda run, rest: F.concat(run, F.coalesce(rest, F.array().cast("array<string>")))))


def _remaining(lines: Column, cuts: Column) -> Column:
    """``lines`` without the sentences in ``cuts``, and without lines that have no other."""
    nothing = F.array().cast("array<string>")

    def left(cut: Column) -> Column:
        parts = _once(sentences(lines[cut["line"]]), lambda found: _between(found, cut["parts"], lambda p: p, lambda p: nothing))
        return _once(parts, lambda rest: F.when(F.size(rest) > 0, F.array(F.array_join(rest, " "))).otherwise(nothing))

    return _between(lines, cuts, lambda c: c["line"], left)


def _cleaned(docs: DataFrame, dropped: str) -> DataFrame:
    """``docs`` without boilerplate in ``text``, and the number of dropped lines."""
    own, cuts, left = (free_name(docs, name) for name in ("own", "cuts", "left"))
    named = docs.withColumn(own, F.xxhash64("doc_id", "text"))
    # Rows without an id come last and count as one document.
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    lines = named.select(F.col(own).alias("own"), doc.alias("doc"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    parts = lines.select("own", "doc", "line", F.posexplode(sentences(F.col("content"))).alias("part", "content"))
    parts = parts.withColumn("digits", F.col("content").rlike("[0-9]"))
    words = parts.select("own", "doc", "line", "part", masked_words(F.col("content"), F.col("digits")).alias("words"), "digits")
    keys = template_keys(F.col("words"), F.col("digits"))
    # Stored, since they are counted first and then looked up.
    keyed = materialize(words.select("own", "doc", "line", "part", keys.alias("templates")).where("templates IS NOT NULL"))
    leaves = keyed.select("own", "doc", "line", "part", F.explode("templates").alias("template")).where("template IS NOT NULL")
    shared = leaves.groupBy("template").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    places = leaves.join(shared, "template").where("doc > first").groupBy("own", "line").agg(F.array_sort(F.collect_set("part")).alias("parts"))
    places = places.groupBy(F.col("own").alias(own)).agg(F.array_sort(F.collect_list(F.struct("line", "parts"))).alias(cuts))
    lines = F.split("text", "\n")
    cleaned = named.join(places, own, "left").withColumn(left, F.when(F.isnotnull(cuts), _once(lines, lambda found: _remaining(found, F.col(cuts)))))
    n_dropped = F.coalesce(F.size(lines) - F.when(F.isnotnull(left), F.size(left)), F.lit(0))
    return cleaned.withColumn(dropped, n_dropped).withColumn("text", F.coalesce(F.array_join(left, "\n"), "text")).drop(own, cuts, left)


def drop_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with lines, and sentences of long lines, of recurring templates dropped from ``text``.

    All rows and columns stay; a text may become empty. Lines repeated within
    one document only, and lines under five words, stay. Rows that share a
    doc_id, or have none, count as one document; those without come last.
    """
    return _cleaned(docs, free_name(docs, "dropped")).select(docs.columns)


def boilerplate_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_lines`` before and ``n_dropped``,
    the lines of which nothing is left; null text has no line."""
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    counted = docs.select("doc_id", "text", F.when(F.isnull("text"), 0).otherwise(n_lines).cast("long").alias("n_lines"))
    return _cleaned(counted, "dropped").select("doc_id", "text", "n_lines", F.col("dropped").cast("long").alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines it shares with earlier ones."""
    return boilerplate_report(read_table(spark, root, "documents"))
