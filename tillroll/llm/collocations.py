"""Phrases whose words occur together far more often than by chance.

Phrases are counted by length. A phrase can only be frequent if both phrases of
one word less in it are, so each pass over the texts counts only those. The
counts are then kept as two streams: in prefix order, by a phrase's words, and in
suffix order, by its words from the last to the first. Merge joins along these
orders give each phrase the counts of its left parts, of its right parts and of
its extensions by a word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import read_table
from tillroll.operators.ranking import top_k
from tillroll.sources.workspace import materialize

LONGEST, LEAST_COUNT, BEST = 5, 100, 2000
#: Language of documents that state none.
UNKNOWN = "und"
#: Bits of the table that marks frequent phrases: 16 MB, whatever the input.
MARKS = 1 << 27
#: Stands between pieces of text; no word has it.
STOP = "."
#: Documents whose words a task holds at once.
AT_ONCE = 2000
#: Parts of a language that are ranked before the whole.
SHARES = 64


class Words:
    """The words of some documents, as numbers in order."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        plain = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), pa.scalar("", pa.large_string())))
        pieces = pc.replace_substring_regex(plain, r"[.,;:!?\n\x0B\x0C\r]+", f" {STOP} ")
        end, blank = (pa.scalar(x, pieces.type) for x in (STOP, " "))
        split = pc.split_pattern_regex(pc.binary_join_element_wise(pieces, end, blank), "[ \t]+")
        flat = pc.list_flatten(split)
        present = pc.not_equal(flat, "")
        coded = pc.filter(flat, present).dictionary_encode()
        self.words, self.codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        named = pc.fill_null(langs, UNKNOWN).dictionary_encode()
        self.languages = named.dictionary
        self.lang = named.indices.to_numpy()[pc.filter(pc.list_parent_indices(split), present).to_numpy()].astype(np.int64)
        # Words from each one to the end of its piece.
        place = np.arange(len(self.codes))
        stops = np.where(self.codes == self.words.index(end).as_py(), place, len(place))
        self.ahead = np.minimum.accumulate(stops[::-1])[::-1] - place
        hashes = lambda names: np.array([zlib.crc32(n.encode()) for n in names.to_pylist()], np.uint64)
        self.word_hashes, self.language_hashes = hashes(self.words), hashes(self.languages)

    def marks(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Bits that stand for the phrases of ``size`` words at ``starts``."""
        mixed = self.language_hashes[self.lang[starts]]
        for i in range(size):
            # Wraps around at 64 bits.
            mixed = (mixed ^ self.word_hashes[self.codes[starts + i]]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return (mixed % np.uint64(MARKS)).astype(np.int64)

    def count(self, size: int, frequent: np.ndarray | None) -> pa.RecordBatch:
        """Counts of the phrases of ``size`` words of which both parts are marked in ``frequent``."""
        starts = np.flatnonzero(self.ahead >= size)
        if frequent is not None:
            for later in (0, 1):
                bits = self.marks(starts + later, size - 1)
                starts = starts[frequent[bits >> 3] >> (bits & 7) & 1 == 1]
        key, first, n = self.lang[starts], np.zeros(0, np.int64), np.zeros(0, np.int64)
        for i in range(size):
            key = key * len(self.words) + self.codes[starts + i]
            _, first, key, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        found = starts[first]
        phrases = pc.binary_join_element_wise(*(self.words.take(pa.array(self.codes[found + i])) for i in range(size)), pa.scalar(" ", self.words.type))
        langs = self.languages.take(pa.array(self.lang[found]))
        return pa.RecordBatch.from_arrays([langs, phrases.cast(pa.string()), pa.array(n, pa.int64())], COLUMNS)

    def totals(self) -> pa.RecordBatch:
        """The number of all words by language, as counts of a null phrase."""
        n = np.bincount(self.lang[self.ahead > 0], minlength=len(self.languages))
        return pa.RecordBatch.from_arrays([self.languages, pa.nulls(len(n), pa.string()), pa.array(n, pa.int64())], COLUMNS)


COLUMNS = ["lang", "phrase", "n"]


def _counts(docs: DataFrame, size: int, frequent: np.ndarray | None) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), AT_ONCE):
                # A copy: Arrow's ascii_lower misreads long strings that are a slice of others.
                part = batch.take(pa.array(range(start, min(start + AT_ONCE, len(batch)))))
                words = Words(part.column("lang"), part.column("text"))
                yield words.count(size, frequent)
                if size == 1:
                    yield words.totals()

    parts = docs.selectExpr("cast(lang AS string) AS lang", "text").mapInArrow(run, "lang string, phrase string, n long")
    return parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _marked(counts: DataFrame, size: int) -> np.ndarray:
    """The table of bits in which the phrases of ``counts`` are marked: at most 4,096 rows of 4 KB."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("lang"), batch.column("phrase"))
            yield pa.RecordBatch.from_arrays([pa.array(words.marks(np.flatnonzero(words.ahead == size), size))], ["mark"])

    bit = F.col("mark") + 1
    table = np.zeros(MARKS // 8, np.uint8)
    marks = counts.where("phrase IS NOT NULL").select("lang", "phrase").mapInArrow(run, "mark long")
    parts = marks.groupBy(F.bitmap_bucket_number(bit).alias("part"))
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        table[(row["part"] - 1) * len(bits) :][: len(bits)] = bits
    return table


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``words`` and ``n`` of all phrases found ``least`` times or more, and ``lang`` and ``total`` of all words."""
    sizes, frequent = [], None
    for size in range(1, longest + 1):
        sizes.append(materialize(_counts(docs, size, frequent).where(F.isnull("phrase") | (F.col("n") >= least))))
        frequent = _marked(sizes[-1], size)
    counts = reduce(DataFrame.unionByName, sizes)
    phrases = counts.where("phrase IS NOT NULL").select("lang", F.split("phrase", " ").alias("words"), "n")
    return phrases, sizes[0].where("phrase IS NULL").select("lang", F.col("n").alias("total"))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language (``lang``, ``rank``, ``phrase``) by ``score``: 1,000 times how much
    more frequent a phrase is than its parts would give by chance, where it is cut to the lowest score.

    ``a``, ``l`` and ``r`` are the counts of the phrase and of the parts, ``n`` that of all words of
    the language. Phrases that nearly always occur in one longer phrase are left out. Marks and line
    ends part phrases; null texts have no word, and a null language is ``und``."""
    phrases, totals = count_phrases(docs, longest, least)
    prefixes = phrases.select("lang", F.col("words").alias("part"), F.col("n").alias("l"))
    suffixes = phrases.select("lang", F.reverse("words").alias("part"), F.col("n").alias("r"))
    size = F.size("words")

    # A longer phrase that is as frequent implies one with a single word more.
    longer = phrases.where(size > 2)
    after = longer.groupBy("lang", F.slice("words", F.lit(1), size - 1).alias("part")).agg(F.max("n").alias("after"))
    before = longer.groupBy("lang", F.slice(F.reverse("words"), F.lit(1), size - 1).alias("part")).agg(F.max("n").alias("before"))
    own = phrases.where(size > 1).withColumn("part", F.col("words"))
    own = own.join(after.hint("merge"), ["lang", "part"], "left").withColumn("part", F.reverse("words"))
    own = own.join(before.hint("merge"), ["lang", "part"], "left")
    alone = F.coalesce(F.greatest("after", "before"), F.lit(0)) < F.col("n")

    cuts = own.where(alone).select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumn("part", F.slice("words", F.lit(1), F.col("cut"))).join(prefixes.hint("merge"), ["lang", "part"])
    cuts = cuts.withColumn("part", F.slice(F.reverse("words"), F.lit(1), size - F.col("cut"))).join(suffixes.hint("merge"), ["lang", "part"])
    exact = lambda c: F.col(c).cast("decimal(38, 0)")
    cuts = cuts.join(totals, "lang").withColumn("above", exact("a") * exact("total") * 1000).withColumn("below", exact("l") * exact("r"))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r", F.col("total").alias("n"))).alias("lowest")
    scored = cuts.groupBy("lang", F.array_join("words", " ").alias("phrase"), "a").agg(lowest).select("lang", "phrase", "a", "lowest.*")

    order = [("score", "desc"), ("a", "desc"), ("phrase", "asc")]
    shares = top_k(scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))), ["lang", "share"], order, best)
    return top_k(shares.drop("rank"), ["lang"], order, best).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(read_table(spark, root, "documents"))
