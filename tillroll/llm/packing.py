"""Packs documents into token sequences of fixed capacity, with little room left over.

Packing is planned on a histogram of lengths, by linear grouping. Large lengths
are cut into groups of equally many pieces and rounded up to the largest of
their group. With so few sizes, the configurations that fill a sequence can be
optimised as a linear programme. Then real pieces take the places, and what
remains is added piece by piece where it fits best. Pieces of equal length are
interchangeable, so the plan says for runs of them where they go, and stays
small whatever the number of documents.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import read_table
from tillroll.llm.tokens import word_ids
from tillroll.sources.workspace import materialize

CAPACITY = 4096
#: Id after the last token of a document.
END = 1
#: Groups of large lengths.
GROUPS = 40
#: Parts of the capacity above which a length is large. Where small pieces abound,
#: they fill gaps best if few others are grouped; otherwise more groups are better.
LARGE = (1 / 3, 1 / 8)
#: Bits of a piece's number among those of its length, in search keys.
NUMBER_BITS = 50


@dataclass
class Plan:
    """Where pieces go: a run of ``count`` pieces of one ``length``, from the
    ``first`` of that length on, ``each`` to a sequence from ``sequence`` on,
    placed from ``offset`` on."""

    capacity: int
    n_sequences: int = 0
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    taken: dict[int, int] = field(default_factory=dict)
    #: Sequences with room, as (first, count) by room, and the rooms that occur in order.
    room: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    rooms: list[int] = field(default_factory=list)

    def open(self, sequence: int, count: int, room: int) -> None:
        if count and room:
            if room not in self.room:
                self.room[room] = []
                insort(self.rooms, room)
            self.room[room].append((sequence, count))

    def put(self, length: int, count: int, each: int, sequence: int, room: int) -> None:
        first = self.taken.get(length, 0)
        self.runs.append((length, first, each, sequence, self.capacity - room))
        self.taken[length] = first + count

    def new_sequences(self, count: int) -> int:
        self.n_sequences += count
        return self.n_sequences - count

    def best_fit(self, length: int, count: int) -> None:
        """Put pieces into the sequences with the least room that is enough."""
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                needed = -(-count // (self.capacity // length))
                self.open(self.new_sequences(needed), needed, self.capacity)
                continue
            room = self.rooms[at]
            sequence, n = self.room[room].pop()
            each = min(room // length, count)
            filled = min(n, count // each)
            self.put(length, filled * each, each, sequence, room)
            self.open(sequence, filled, room - each * length)
            self.open(sequence + filled, n - filled, room)
            count -= filled * each
            if not self.room[room]:
                del self.room[room], self.rooms[self.rooms.index(room)]

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their number among those of their length."""
        run = np.searchsorted(self.keys, (length << NUMBER_BITS) + number, side="right") - 1
        _, first, each, sequence, offset = self.table[run].T
        nth = number - first
        return sequence + nth // each, offset + nth % each * length

    def finish(self) -> Plan:
        self.table = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        self.keys = (self.table[:, 0] << NUMBER_BITS) + self.table[:, 1]
        self.runs, self.room, self.rooms = [], {}, []
        return self


def fullest(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence with pieces of ``sizes``, and its worth."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for filled in range(int(sizes.min()), capacity + 1):
        best[filled], last[filled] = best[filled - 1], -1
        fits = np.flatnonzero(sizes <= filled)
        values = best[filled - sizes[fits]] + worth[fits]
        top = int(values.argmax())
        if values[top] > best[filled] + 1e-12:
            best[filled], last[filled] = values[top], fits[top]
    times, filled = np.zeros(len(sizes)), capacity
    while filled > 0:
        if last[filled] < 0:
            filled -= 1
        else:
            times[last[filled]] += 1
            filled -= int(sizes[last[filled]])
    return float(best[capacity]), times


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Ways to fill sequences (one per column: pieces of each size) and how often
    to use each, so that ``counts`` pieces need the fewest sequences; fractions included.

    Starts with sequences of one size each. As long as some other way is worth
    more than a sequence at the present prices of the sizes, it replaces one."""
    ways = np.diag((capacity // sizes).astype(float))
    for _ in range(50 * len(sizes)):
        worth, new = fullest(sizes, np.linalg.solve(ways.T, np.ones(len(sizes))), capacity)
        if worth <= 1 + 1e-7:
            break
        used, change = np.linalg.solve(ways, counts), np.linalg.solve(ways, new)
        up = change > 1e-9
        leaving = np.flatnonzero(up)[np.argmin(used[up] / change[up])]
        ways[:, leaving] = new
    return ways.astype(int), np.linalg.solve(ways, counts)


def _cut_groups(histogram: list[tuple[int, int]], groups: int) -> list[list[list[int]]]:
    """Runs of (length, count), longest first, cut into groups of equally many pieces.

    A few lengths are groups of their own, and neighbours with the same greatest length become one."""
    if len(histogram) <= groups:
        return [[list(run)] for run in histogram]
    total = sum(n for _, n in histogram)
    ends = [total * (g + 1) // groups for g in range(groups)]
    cut, past = [[] for _ in ends], 0
    g = 0
    for length, n in histogram:
        while n:
            while ends[g] <= past:
                g += 1
            take = min(n, ends[g] - past)
            cut[g].append([length, take])
            past, n = past + take, n - take
    merged: list[list[list[int]]] = []
    for group in filter(None, cut):
        if merged and merged[-1][0][0] == group[0][0]:
            merged[-1] += group
        else:
            merged.append(group)
    return merged


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> Plan:
    """Plan sequences for so many pieces of each length, 1 to ``capacity``."""
    fewest = -(-sum(length * n for length, n in histogram.items()) // capacity)
    best = None
    for part in LARGE:
        plan = _plan(histogram, capacity, groups, part * capacity)
        if best is None or plan.n_sequences < best.n_sequences:
            best = plan
        if best.n_sequences == fewest:
            break
    return best


def _plan(histogram: dict[int, int], capacity: int, groups: int, small: float) -> Plan:
    """A plan in which lengths above ``small`` are grouped."""
    plan = Plan(capacity)
    if full := histogram.get(capacity, 0):
        plan.put(capacity, full, 1, plan.new_sequences(full), capacity)
    rest = {length: n for length, n in histogram.items() if n and length < capacity}
    large = sorted(((length, n) for length, n in rest.items() if length > small), reverse=True)
    if large:
        grouped = _cut_groups(large, min(groups, sum(n for _, n in large)))
        sizes = np.array([g[0][0] for g in grouped])
        counts = np.array([sum(n for _, n in g) for g in grouped], float)
        ways, often = configurations(sizes, counts, capacity)
        for way, times in zip(ways.T, np.floor(often + 1e-6).astype(int)):
            if times <= 0:
                continue
            # Sequences of one kind, split wherever a place changes its length.
            parts = [(plan.new_sequences(times), times, capacity)]
            for group in np.repeat(np.arange(len(sizes)), way):
                split = []
                for sequence, n, room in parts:
                    while n and grouped[group]:
                        length, left = grouped[group][0]
                        take = min(n, left)
                        plan.put(length, take, 1, sequence, room)
                        split.append((sequence, take, room - length))
                        grouped[group][0][1] -= take
                        if take == left:
                            grouped[group].pop(0)
                        sequence, n = sequence + take, n - take
                    if n:
                        split.append((sequence, n, room))
                parts = split
            for part in parts:
                plan.open(*part)
        rest = {length: n - plan.taken.get(length, 0) for length, n in rest.items()}
    for length in sorted(rest, reverse=True):
        plan.best_fit(length, rest[length])
    return plan.finish()


def _narrow(ids: bytes) -> bytes:
    """32-bit ids in two bytes each, if they all fit."""
    wide = np.frombuffer(ids, "<u4")
    return wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else ids


def _wide(ids: bytes, length: int) -> bytes:
    return np.frombuffer(ids, f"<u{len(ids) // length}").astype("<u4").tobytes()


def cut_pieces(docs: DataFrame, encode: Callable[[], Callable[[bytes], bytes]], capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``docs``: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, little-endian
    numbers of two bytes if all of a piece fit, else of four. Each document ends with the id ``END``.

    ``encode`` is called once in each task and gives the function from UTF-8 text to ids."""
    end = END.to_bytes(4, "little")

    def pieces(batch: pa.RecordBatch, ids_of: Callable[[bytes], bytes]) -> Iterable[tuple]:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.large_binary())):
            ids = ids_of(text.as_py() or b"") + end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start : start + 4 * capacity]
                yield doc_id.as_py(), piece, start // 4, len(part) // 4, _narrow(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encode()
        for batch in batches:
            # A few hundred documents at a time, so that pieces of long ones don't pile up.
            for start in range(0, len(batch), 256):
                columns = zip(*pieces(batch.slice(start, 256), ids_of))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE_TYPES)], PIECE_COLUMNS)

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(run, PIECE_SCHEMA)


PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with their ``number`` among those of equal length, from 0.

    A length that many pieces have is numbered in as many shares as the session
    has shuffle partitions."""
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(shares))
    shared = pieces.withColumn("share", share)
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    counts = shared.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = counts.select("length", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece"))
    return shared.withColumn("within", within).join(before, ["length", "share"]).withColumn("number", F.col("before") + F.col("within") - 1)


def pack_documents(docs: DataFrame, encode: Callable[[], Callable[[bytes], bytes]], capacity: int = CAPACITY) -> DataFrame:
    """Every piece of ``docs`` (see :func:`cut_pieces`) with its ``sequence_id`` and its ``offset`` there;
    ``ids`` are little-endian unsigned 32-bit numbers.

    No sequence has more than ``capacity`` ids or a gap. Null and empty texts are
    a piece of one id. Rows that share a doc_id, or have none, are documents of their own."""
    # Stored, so that texts are tokenized once.
    pieces = materialize(cut_pieces(docs, encode, capacity))
    # At most one row per length.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            places = [pa.array(p, pa.int64()) for p in plan.places(length, number)]
            ids = map(_wide, batch.column("ids").to_pylist(), length.tolist())
            columns = [*(batch.column(c) for c in PIECE_COLUMNS[:-1]), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, *places], [*PIECE_COLUMNS, "sequence_id", "offset"])

    numbered = _numbered(pieces).select(*PIECE_COLUMNS, F.col("number").cast("long").alias("number"))
    return numbered.mapInArrow(run, f"{PIECE_SCHEMA}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where the pieces of every document go, with a checksum of their ids.

    ``tokenizers`` is the folder with the tokenizer file, by default the one in ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, root, "documents"), lambda: word_ids(path).encode)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(*PIECE_COLUMNS[:-1], "ids_crc32", "sequence_id", "offset")
