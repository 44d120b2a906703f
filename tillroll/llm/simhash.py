"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits must agree on some blocks of bits, so
each is filed once per choice of blocks. Inside a file, every fingerprint has
a table of its Hamming distances to fixed reference fingerprints. By the
triangle inequality two fingerprints can't be closer than the largest
difference between their tables, which discards nearly all pairs; the bits of
the survivors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.frames import free_name, read_table
from tillroll.sources.workspace import materialize

SEED = 42
#: Reference fingerprints, fixed random numbers.
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 63, 16, dtype=np.uint64) << np.uint64(1)
#: Fingerprints in one part of a file.
FILE_ROWS = 20_000
#: Bytes of ASCII capitals in lower case.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LANES = np.uint64(0x0101010101010101)


def bit_majority(hashes: np.ndarray) -> int:
    """The number whose bits are those set in over half of ``hashes``."""
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        # Eight counters in one word, emptied before they can overflow.
        lanes = (hashes >> np.uint64(bit)) & LANES
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return sum(1 << i for i, n in enumerate(counts.ravel().tolist()) if 2 * n > len(hashes))


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text``; 0 if it has no word."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(SEED))
    return bit_majority(np.fromiter(hashes, np.uint64))


def with_fingerprints(docs: DataFrame, shingle: int = 3, name: str = "print") -> DataFrame:
    """``docs`` with the 64-bit SimHash of ``text`` as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            at = batch.schema.get_field_index(name)
            yield batch.set_column(at, batch.schema.field(at), pa.array(prints.view(np.int64)))

    empty = docs.withColumn(name, F.lit(0).cast("long"))
    return empty.mapInArrow(run, empty.schema)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def block_masks(distance: int, blocks: int) -> list[int]:
    """Masks of bits, of which two fingerprints at ``distance`` or less agree
    on at least one: all choices of ``blocks - distance`` blocks."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(block, blocks - distance)]


def _filed(prints: DataFrame, distance: int, blocks: int, file_rows: int) -> DataFrame:
    """Every fingerprint once per block choice, under the file it shares with
    all that agree with it there. Files of more than ``file_rows`` are split
    into parts, and each two parts get a file of their own."""
    masks = F.array(*(F.lit(m) for m in block_masks(distance, blocks)))
    keys = F.transform(masks, lambda mask, i: F.xxhash64(i, mask.bitwiseAND(F.col("print"))))
    filed = prints.select("print", F.explode(keys).alias("file"))
    large = filed.groupBy("file").count().where(F.col("count") > file_rows)
    parts = F.coalesce(F.ceil(F.col("count") / file_rows), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print", "file"), F.col("parts")).cast("int")
    pair = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("file", F.least(other, F.col("own")), F.greatest(other, F.col("own"))),
    )
    split = filed.join(large, "file", "left").withColumn("parts", parts).withColumn("own", own)
    return split.select("print", F.explode(pair).alias("file"))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the trees of each ``a`` and ``b``; roots are the smallest rows."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(root, b, a)
        while (root != root[root]).any():
            root = root[root]
    return root


def _links(file: np.ndarray, prints: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links that join all fingerprints of a file within ``distance``, at most
    one per row. Rows are sorted by file and distance to the first pivot."""
    bits = prints.view(np.uint64)
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    root = left = np.arange(len(bits))
    step = 1
    while len(left := left[: np.searchsorted(left, len(bits) - step)]):
        right = left + step
        # Later rows are no closer to the first pivot, so a row that has left this range is done.
        near = (file[left] == file[right]) & (table[right, 0] - table[left, 0] <= distance)
        left, right = left[near], right[near]
        alike = np.abs(table[left] - table[right]).max(1, initial=0) <= distance
        a, b = left[alike], right[alike]
        linked = np.bitwise_count(bits[a] ^ bits[b]) <= distance
        root = _merge(root, a[linked], b[linked])
        step += 1
    child = np.flatnonzero(root != np.arange(len(bits)))
    return pa.RecordBatch.from_arrays([pa.array(prints[child]), pa.array(prints[root[child]])], ["a", "b"])


def fingerprint_links(prints: DataFrame, distance: int = 3, blocks: int = 5, file_rows: int = FILE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``).

    Two fingerprints are joined by a path of links exactly if a path of steps
    of ``distance`` or fewer differing bits joins them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = prints = np.zeros(0, np.int64)
        for batch in batches:
            file = np.concatenate((file, batch.column("file").to_numpy()))
            prints = np.concatenate((prints, batch.column("print").to_numpy()))
            # The last file may go on in the next batch.
            whole = int(np.argmax(file == file[-1])) if len(file) else 0
            yield _links(file[:whole], prints[:whole], distance)
            file, prints = file[whole:], prints[whole:]
        yield _links(file, prints, distance)

    pivot = F.bit_count(F.col("print").bitwiseXOR(F.lit(_signed(int(PIVOTS[0])))))
    filed = _filed(prints, distance, blocks, file_rows).repartition("file").sortWithinPartitions("file", pivot)
    return filed.mapInArrow(run, "a long, b long")


def _grouped(prints: DataFrame, distance: int) -> DataFrame:
    """``print`` and ``component``, for fingerprints linked with another."""
    components = connected_components(fingerprint_links(prints.select("print").distinct(), distance))
    return components.withColumnRenamed("node", "print")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per row.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id that links lead to, the
    document's own included. Null and wordless texts have fingerprint zero and
    link like any other. A null doc_id never names a component; the id is null
    if the component has no other.
    """
    prints = materialize(with_fingerprints(docs.selectExpr("cast(doc_id AS long) AS doc_id", "text"), shingle).drop("text"))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    named = first.join(_grouped(prints, distance), "print", "left").withColumn("component", F.coalesce("component", "print"))
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(ids, "component").select("print", "component_id")
    return prints.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates.

    The row with the smallest doc_id stays; a row without an id stays only if
    none in its group has one. Of repeated rows one stays. All columns are kept.
    """
    row, bits = free_name(docs, "row"), free_name(docs, "print")
    numbered = materialize(with_fingerprints(docs, shingle, bits).withColumn(row, F.monotonically_increasing_id()))
    prints = numbered.select(F.col(bits).alias("print"), F.struct(F.isnull("doc_id"), "doc_id", row).alias("rank"))
    first = prints.groupBy("print").agg(F.min("rank").alias("rank"))
    named = first.join(_grouped(prints, distance), "print", "left")
    kept = named.groupBy(F.coalesce("component", "print")).agg(F.min("rank").alias("rank")).select(f"rank.{row}")
    return numbered.join(kept, row, "left_semi").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
