"""Find and remove benchmark passages in training documents.

Each task indexes its documents shard by shard with an FM-index and looks up
every benchmark phrase in it, so the corpus is read once and never shuffled.
A phrase is a window of ``window`` consecutive words of a benchmark item; an
item with fewer words is one phrase. Words are runs of letters, digits and
non-ASCII characters, compared without regard to ASCII case.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fm_index import FMIndex
from tillroll.llm.frames import free_name, read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of words in lower case, all others as blanks.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
#: Benchmark text that one pass over the documents looks for; more takes more passes.
PASS_BYTES = 16 << 20
#: Document text in one index.
SHARD_BYTES = 12 << 20


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass
class Phrases:
    """The distinct phrases of some benchmark items, as word numbers."""

    numbers: dict[bytes, int]
    phrases: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str | None, str]], window: int) -> Phrases | None:
        numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text.encode())]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i : i + window]), set()).update([] if item is None else [item])
        if not owners:
            return None
        lengths = np.array([len(p) for p in owners])
        phrases = np.zeros((len(owners), lengths.max()), np.int32)
        for row, phrase in zip(phrases, owners):
            row[: len(phrase)] = phrase
        return cls(numbers, phrases, lengths, [sorted(o) for o in owners.values()])

    def find(self, texts: list[bytes | None]) -> tuple[list[int], dict[int, list[tuple[int, int]]], dict[int, set[str]]]:
        """Words per text, and for texts with phrases their word spans and items."""
        each = [np.fromiter(map(self.numbers.get, w, repeat(0)), np.int32, len(w)) for w in map(words_of, (t or b"" for t in texts))]
        counts = [len(x) for x in each]
        starts = np.concatenate(([0], np.cumsum([n + 1 for n in counts])))
        ids = np.zeros(starts[-1] + 1, np.int32)
        for start, x in zip(starts, each):
            ids[start : start + len(x)] = x
        # Only runs of benchmark words that are as long as the shortest phrase can hold one.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids > 0))))
        edges = edges.reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= self.lengths.min()]
        if not len(edges):
            return counts, {}, {}
        sizes = edges[:, 1] - edges[:, 0] + 1
        places = np.repeat(edges[:, 0] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
        index = FMIndex(ids[places])
        found, low, high = index.search(self.phrases, self.lengths)
        hits = high - low
        rows = np.repeat(low - np.concatenate(([0], np.cumsum(hits)[:-1])), hits) + np.arange(hits.sum())
        at = places[index.locate(rows)]
        phrase = np.repeat(found, hits)
        return counts, self._spans(at, phrase, starts), self._items(at, phrase, starts)

    def _spans(self, at: np.ndarray, phrase: np.ndarray, starts: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        order = np.argsort(at, kind="stable")
        begin, end = at[order], np.maximum.accumulate((at + self.lengths[phrase])[order])
        new = np.concatenate(([True], begin[1:] > end[:-1])) if len(begin) else np.zeros(0, bool)
        last = np.concatenate((new[1:], [True])) if len(begin) else new
        spans: dict[int, list[tuple[int, int]]] = {}
        for b, e in zip(begin[new].tolist(), end[last].tolist()):
            text = int(np.searchsorted(starts, b, "right")) - 1
            spans.setdefault(text, []).append((b - int(starts[text]), e - int(starts[text])))
        return spans

    def _items(self, at: np.ndarray, phrase: np.ndarray, starts: np.ndarray) -> dict[int, set[str]]:
        text = np.searchsorted(starts, at, "right") - 1
        items: dict[int, set[str]] = {}
        for t, p in np.unique(np.stack((text, phrase), 1), axis=0).tolist():
            items.setdefault(t, set()).update(self.items[p])
        return items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans in which touching and overlapping ones are one."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def _passes(benchmark: DataFrame, window: int, pass_bytes: int) -> Iterator[Phrases]:
    """The benchmark in parts of bounded size."""
    part, size = [], 0
    rows = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    for item, text in rows.toLocalIterator():
        part.append((item, text))
        size += len(text)
        if size >= pass_bytes:
            yield Phrases.of(part, window)
            part, size = [], 0
    yield Phrases.of(part, window)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Pieces of the batches with bounded text, and their texts."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        size, start = 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text or b"")
            if size >= SHARD_BYTES or i == len(texts):
                yield batch.slice(start, i - start), texts[start:i]
                size, start = 0, i


def _with_column(batch: pa.RecordBatch, name: str, values: list) -> pa.RecordBatch:
    at = batch.schema.get_field_index(name)
    field = batch.schema.field(at)
    return batch.set_column(at, field, pa.array(values, field.type))


def _marker(phrases: Phrases | None, marks: str) -> Callable:
    """Adds what one part of the benchmark finds to the column ``marks``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, texts in _shards(batches):
            if phrases:
                counts, spans, items = phrases.find(texts)
            else:
                counts, spans, items = [len(words_of(t or b"")) for t in texts], {}, {}
            found = []
            for i, old in enumerate(shard.column(marks).to_pylist()):
                both = merge_spans([(s["first"], s["past"]) for s in old["spans"]] + spans.get(i, []))
                found.append(
                    {
                        "n_words": counts[i],
                        "spans": [{"first": first, "past": past} for first, past in both],
                        "items": sorted({*old["items"], *items.get(i, ())}),
                    }
                )
            yield _with_column(shard, marks, found)

    return mark


def mark_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, marks: str = "marks", pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """``docs`` with a struct column of what was found in ``text``.

    The struct has ``n_words``, ``spans`` (first word and the word past the
    end, counted from 0, merged and in order) and ``items`` (ids of benchmark
    items with a phrase in the text, as strings, sorted). A null or empty text
    has no words. Benchmark rows without text are ignored; one without an id
    marks words but names no item. Rows that are repeated are each marked.
    """
    kind = "struct<n_words: long, spans: array<struct<first: long, past: long>>, items: array<string>>"
    none = F.struct(F.lit(0).cast("long"), F.array(), F.array()).cast(kind)
    out = docs.withColumn(marks, none)
    for phrases in _passes(benchmark, window, pass_bytes):
        out = out.mapInArrow(_marker(phrases, marks), out.schema)
    return out


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """One row per document: word counts and the benchmark items it repeats."""
    found = mark_benchmark_words(docs.select("doc_id", "text"), benchmark, window, pass_bytes=pass_bytes)
    hit = F.aggregate("marks.spans", F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])
    return found.select(
        "doc_id",
        F.col("marks.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("marks.items").cast("long").alias("n_items"),
        F.col("marks.items").alias("items"),
        F.col("marks.spans").alias("spans"),
    )


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, past in spans:
        kept.append(text[at : places[first][0]])
        at = places[past - 1][1]
    return "".join([*kept, text[at:]])


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the benchmark's phrases cut out of ``text``.

    All rows and columns stay; texts without a phrase stay as they are.
    """
    marks = free_name(docs, "marks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[(s["first"], s["past"]) for s in m["spans"]] for m in batch.column(marks).to_pylist()]
            texts = batch.column("text").to_pylist()
            yield _with_column(batch, "text", [cut_words(t, s) if s else t for t, s in zip(texts, spans)])

    found = mark_benchmark_words(docs, benchmark, window, marks)
    return found.mapInArrow(cut, found.schema).select(docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which items."""
    report = contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
