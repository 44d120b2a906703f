"""The layered lake: table addresses, readers and writers.

A table lives at ``<root>/<layer>/<name>``; ``root`` is any URI Hadoop can
reach (a shared file system or an object store). Writers go through Spark's
commit protocol, so a finished write carries a ``_SUCCESS`` marker and a
reader can tell a complete table from an interrupted one.

Gold tables keep generations: every run writes ``<table>/<stamp>`` and the
newest complete generation is the current one.

Replacing only some partitions of a table can't be one atomic step. While it
goes on the table counts as incomplete, so no reader takes a mixture of old and
new rows; after a stop it has to be built again.

Tables of many small folders on a local or mounted disk are the exception: their
files are written by Arrow, since Hadoop starts two processes for each folder it
makes there. They get their ``_SUCCESS`` marker last, too.

Bronze sales grows by deliveries. Each has a folder ``batch=<name>`` of its own
below the table, partitioned like the table. A delivery counts from the moment
its folder is complete, so one that is sent again under its name, or whose
write was interrupted, never appears twice or in part.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from multiprocessing.pool import ThreadPool
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GENERATION_FORMAT = "%Y%m%d-%H%M%S-%f"
SUCCESS = "_SUCCESS"
BATCH = "batch="
#: Stands in a table while some of its partitions are replaced.
CHANGING = "_changing"
#: Stands in a table for each delivery that its rows include.
INCLUDED = "_includes-"
#: Stands in a delivery that took the place of earlier rows.
REPLACES = "_replaces-others"
#: Rows that are to replace others in deliveries, and what stands in the table while they do.
STAGED, REWRITING = "_staged", f"{CHANGING}-rows"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Options for tables of many small folders. On a local disk Hadoop adds a checksum file to every data file, and making
#: files takes most of the time; Parquet pages have checksums of their own. Other stores are written as always.
PLAIN_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
#: Rows of a folder that one task writes; larger folders are split.
TASK_ROWS = 1_000_000
#: Rows that a task gathers before it writes them to a folder's file.
GROUP_ROWS = 100_000
#: Characters that Spark writes as %XX in the names of folders.
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def generation_stamp(at: _dt.datetime | None = None) -> str:
    """Folder name of a gold generation started at ``at`` (UTC now by default)."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    return at.strftime(GENERATION_FORMAT)


# --------------------------------------------------------------------------
# File-system helpers (metadata only, through Hadoop's FileSystem API)
# --------------------------------------------------------------------------


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose last write committed."""
    at = path.rstrip("/")
    return path_exists(spark, f"{at}/{SUCCESS}") and not path_exists(spark, f"{at}/{CHANGING}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def _touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


@contextmanager
def changing(spark: SparkSession, path: str) -> Iterator[None]:
    """Keeps readers from the table at ``path`` until the block ends; for good if it fails."""
    marker = f"{path.rstrip('/')}/{CHANGING}"
    if path_exists(spark, marker):
        raise RuntimeError(f"a change of {path} stopped halfway; build the table again")
    _touch(spark, marker)
    yield
    _touch(spark, f"{path.rstrip('/')}/{SUCCESS}")
    fs, hpath = _fs_and_path(spark, marker)
    fs.delete(hpath, False)


def state_of(spark: SparkSession, path: str) -> str:
    """Text that changes whenever the table or file at ``path`` is written."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return f"{path} missing"
    status = fs.getFileStatus(hpath)
    if status.isDirectory() and is_complete(spark, path):
        status = fs.getFileStatus(_fs_and_path(spark, f"{path}/{SUCCESS}")[1])
    elif status.isDirectory():
        return "\n".join(state_of(spark, f"{path}/{name}") for name in list_children(spark, path))
    return f"{path} {status.getLen()} {status.getModificationTime()}"


def states_of(spark: SparkSession, inputs: Sequence[str]) -> str:
    """A short text that stands for ``inputs`` as they are."""
    return hashlib.sha256("\n".join(state_of(spark, i) for i in inputs).encode()).hexdigest()


def mark_inputs(spark: SparkSession, path: str, states: str) -> None:
    """Note that the table at ``path`` was built from inputs in these ``states``."""
    _touch(spark, f"{path}/_inputs-{states}")


def is_current(spark: SparkSession, path: str, states: str) -> bool:
    """True when ``path`` is complete and was built from inputs in these ``states``."""
    return is_complete(spark, path) and path_exists(spark, f"{path}/_inputs-{states}")


def mark_included(spark: SparkSession, path: str, batches: Iterable[str]) -> None:
    """Note that the rows of the table at ``path`` include these deliveries."""
    for name in set(batches) - included_batches(spark, path):
        _touch(spark, f"{path}/{INCLUDED}{name}")


def included_batches(spark: SparkSession, path: str) -> set[str]:
    """The deliveries that the table at ``path`` includes; none if it is incomplete."""
    if not is_complete(spark, path):
        return set()
    return {n.removeprefix(INCLUDED) for n in list_children(spark, path) if n.startswith(INCLUDED)}


# --------------------------------------------------------------------------
# Readers
# --------------------------------------------------------------------------


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table. Give ``schema`` for tables partitioned by text
    columns, so that partition values such as ``"017"`` stay text."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def complete_generations(spark: SparkSession, path: str) -> list[str]:
    """Paths of the complete generations of a gold table, oldest first."""
    names = [n for n in list_children(spark, path) if not n.startswith(("_", "."))]
    return [f"{path}/{n}" for n in names if is_complete(spark, f"{path}/{n}")]


def newest_generation(spark: SparkSession, path: str) -> str | None:
    """Path of the newest complete generation of a gold table, if any."""
    return next(reversed(complete_generations(spark, path)), None)


def read_newest_generation(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    newest = newest_generation(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no complete generation under {path}")
    return read_table(spark, newest, schema)


# --------------------------------------------------------------------------
# Writers
# --------------------------------------------------------------------------


def write_snapshot(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace an unpartitioned table. ``single_file`` is meant for tables of
    bounded size only (such as the category tree)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


def spread(df: DataFrame, keys: Sequence[str], rows: DataFrame | None = None) -> DataFrame:
    """Deal rows by partition values over all shuffle partitions.

    For tables with thousands of small folders, where creating files takes
    longer than writing rows. Folders of more than ``TASK_ROWS`` rows, counted
    beforehand, are dealt to several tasks. ``rows`` may give the counts' input:
    at least the rows of ``df``, but cheaper to read."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df if rows is None else rows).groupBy(*(F.col(k).alias(f"large_{k}") for k in keys)).agg(F.count("*").alias("large_rows"))
    large = local_copy(counts.where(F.col("large_rows") > TASK_ROWS))
    if large is None:
        return df.repartition(tasks, *keys)
    same = [F.col(k).eqNullSafe(F.col(f"large_{k}")) for k in keys]
    shares = F.ceil(F.coalesce("large_rows", F.lit(1)) / F.lit(TASK_ROWS))
    dealt = df.join(F.broadcast(large), reduce(and_, same), "left").withColumn("large_share", F.pmod(F.xxhash64(*df.columns), shares))
    return dealt.repartition(tasks, *keys, "large_share").select(*df.columns)


def local_copy(df: DataFrame) -> DataFrame | None:
    """The rows of a table of bounded size as a local one, None if there are none."""
    rows = df.collect()
    return df.sparkSession.createDataFrame(rows, df.schema) if rows else None


def folder_namer(keys: Sequence[str]) -> Callable[[Sequence], str]:
    """Gives the folder of a partition below its table, as Spark names it."""

    def name(values: Sequence) -> str:
        texts = [NO_VALUE if v is None or v == "" else ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", str(v)) for v in values]
        return "/".join(f"{k}={t}" for k, t in zip(keys, texts))

    return name


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it; None if it is in another store."""
    fs, hpath = _fs_and_path(spark, path)
    return str(hpath.toUri().getPath()) if fs.getScheme() == "file" else None


def _folder_writer(at: str, keys: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes rows, sorted by their ``folder``, into files of about ``GROUP_ROWS`` rows at most.

    The function stands alone, so that executors need not have this library."""
    run, folder_of = uuid.uuid4().hex, folder_namer(keys)

    def write(rows: list[pa.RecordBatch], name: str, file: str) -> None:
        folder = f"{at}/{folder_of(name.split(chr(0)))}"
        os.makedirs(folder, exist_ok=True)
        # Under a passing name first, so that a repeated task replaces a file whole.
        passing = f"{folder}/.{uuid.uuid4().hex}"
        pq.write_table(pa.Table.from_batches(rows), passing)
        os.replace(passing, f"{folder}/{file}")

    def write_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, files, folder, rows = TaskContext.get().partitionId(), 0, None, []
        for batch in batches:
            runs, data, start = pc.run_end_encode(batch["folder"]), batch.drop_columns(["folder", *keys]), 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if rows and (name != folder or sum(map(len, rows)) >= GROUP_ROWS):
                    write(rows, folder, f"part-{task:05d}-{files:04d}-{run}.snappy.parquet")
                    rows, files = [], files + 1
                folder = name
                rows.append(data.slice(start, end - start))
                start = end
        if rows:
            write(rows, folder, f"part-{task:05d}-{files:04d}-{run}.snappy.parquet")
        yield pa.RecordBatch.from_pydict({"task": [task]})

    return write_all


def write_small_folders(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Replace a table of many small folders by ``df``, whose folders are dealt to tasks already."""
    spark = df.sparkSession
    at = local_path(spark, path)
    if at is None:
        df.write.mode("overwrite").partitionBy(*keys).parquet(path)
        return
    # Empties the table and leaves it incomplete.
    nothing = spark.createDataFrame([], df.schema).write.mode("overwrite").partitionBy(*keys)
    nothing.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    values = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    placed = df.withColumn("folder", F.concat_ws("\0", *values)).sortWithinPartitions("folder")
    # One row per task.
    placed.mapInArrow(_folder_writer(at, keys), "task long").collect()
    _touch(spark, f"{path.rstrip('/')}/{SUCCESS}")


def overwrite_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    one_file_per_partition: bool = False,
    many_folders: bool = False,
    rows: DataFrame | None = None,
) -> None:
    """Replace a whole table partitioned by ``keys``.

    With ``one_file_per_partition`` every partition value goes to one task
    (use it for aggregated tables whose partitions are bounded), with
    ``many_folders`` see :func:`spread`. Otherwise a rebalance lets adaptive
    execution split large partitions across tasks.
    """
    if many_folders:
        write_small_folders(spread(df, keys, rows), path, keys)
        return
    out = df.repartition(*keys) if one_file_per_partition else df.hint("rebalance", *keys)
    out.write.mode("overwrite").options(**PLAIN_FILES).partitionBy(*keys).parquet(path)


def _write_partitions(df: DataFrame, path: str, keys: Sequence[str], rows: DataFrame | None = None) -> None:
    """Replace the partitions that ``df`` has rows for; see :func:`spread` for ``rows``."""
    writer = spread(df, keys, rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**PLAIN_FILES).partitionBy(*keys).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for; all other
    partitions stay untouched."""
    with changing(df.sparkSession, path):
        _write_partitions(df, path, keys)


def _contents(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A row per partition with its row count and the sum of its rows' hashes."""
    rows = F.xxhash64(*sorted(df.columns)).cast("decimal(38, 0)")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum(rows).alias("hashes"))


def replace_partitions(df: DataFrame, path: str, keys: Sequence[str], scope: Column) -> None:
    """Replace all rows of a table within ``scope``, a condition on ``keys``.

    Only partitions whose rows change are written; those that lose all their
    rows get an empty file. ``df`` is read twice, so it should be stored."""
    spark = df.sparkSession
    if not is_complete(spark, path):
        if list_children(spark, path):
            raise FileNotFoundError(f"{path} was not written completely")
        return overwrite_partitions(df, path, keys)
    old = _contents(read_table(spark, path, df.schema).where(scope), keys)
    new = _contents(df, keys)
    # At most one row for each partition of the table.
    emptied = old.select(*keys).subtract(new.select(*keys)).collect()
    differ = local_copy(new.subtract(old).select(*(F.col(k).alias(f"new_{k}") for k in keys)))
    if differ is None and not emptied:
        return None
    with changing(spark, path):
        if differ is not None:
            same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in keys]
            _write_partitions(df.join(differ, reduce(and_, same), "left_semi"), path, keys, df)
        _empty_partitions(spark, path, keys, df.drop(*keys).schema, emptied)
    return None


def rewrite_partitions(df: DataFrame, path: str, keys: Sequence[str], partitions: DataFrame) -> None:
    """Replace the ``partitions`` of a table, given by their ``keys``, by the rows of ``df``, which are all in them."""
    spark = df.sparkSession
    # At most one row for each partition of the table.
    emptied = partitions.subtract(df.select(*keys)).collect()
    with changing(spark, path):
        _write_partitions(df, path, keys)
        _empty_partitions(spark, path, keys, df.drop(*keys).schema, emptied)


def _empty_partitions(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, partitions: Sequence) -> None:
    nothing, folder_of, at = spark.createDataFrame([], schema), folder_namer(keys), local_path(spark, path)
    no_rows = nothing.toArrow()

    def empty(values: Sequence) -> None:
        folder = folder_of(values)
        names = os.listdir(f"{at}/{folder}") if at and os.path.isdir(f"{at}/{folder}") else []
        files = [n for n in names if n.endswith(".parquet")]
        if not files or any(n.endswith(".crc") for n in names):
            nothing.write.mode("overwrite").options(**PLAIN_FILES).parquet(f"{path}/{folder}")
            return
        # Without a Spark job for each folder, which takes longer than all else.
        for name in files:
            passing = f"{at}/{folder}/.{uuid.uuid4().hex}"
            pq.write_table(no_rows, passing)
            os.replace(passing, f"{at}/{folder}/{name}")

    # Tiny writes that mostly wait for the file system.
    with ThreadPool(16) as pool:
        pool.map(empty, partitions)


def append_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append to a partitioned table; NULL keys land in the default partition."""
    df.hint("rebalance", *keys).write.mode("append").partitionBy(*keys).parquet(path)


def write_capped(df: DataFrame, path: str, keys: Sequence[str], max_rows_per_file: int) -> None:
    """Append partitioned by ``keys`` with at most ``max_rows_per_file`` rows in
    any file. The rebalance spreads a hot key over many tasks, and the cap
    splits whatever a task still holds."""
    (
        df.hint("rebalance", *keys)
        .write.mode("append")
        .option("maxRecordsPerFile", str(int(max_rows_per_file)))
        .partitionBy(*keys)
        .parquet(path)
    )


def write_generation(
    df: DataFrame,
    path: str,
    stamp: str,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write a new generation ``<path>/<stamp>``, keeping older ones."""
    target = f"{path.rstrip('/')}/{stamp}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(target)
    return target


# --------------------------------------------------------------------------
# Deliveries
# --------------------------------------------------------------------------


def batch_folder(path: str, name: str) -> str:
    if not re.fullmatch(r"[\w.-]+", name):
        raise ValueError(f"a delivery's name has letters, digits, '_', '.' and '-' only, not {name!r}")
    return f"{path.rstrip('/')}/{BATCH}{name}"


def append_batch(df: DataFrame, path: str, name: str, keys: Sequence[str], measures: Mapping[str, Column] | None = None) -> dict | None:
    """Add ``df`` to the table at ``path`` as the delivery ``name``.

    Returns the ``measures``, aggregates over the rows as they are written (their number by default). If that
    delivery is already complete, nothing is written and the result is None.
    After a failure at any point the same call writes it anew."""
    folder = batch_folder(path, name)
    if is_complete(df.sparkSession, folder):
        return None
    rows = spread(df, keys) if keys else df
    measured, measures = Observation(), measures or {"rows": F.count(F.lit(1))}
    # After the shuffle, so that rows which a lost task sends again count once.
    rows = rows.observe(measured, *(c.alias(k) for k, c in measures.items()))
    if keys:
        write_small_folders(rows, folder, keys)
    else:
        rows.write.mode("overwrite").options(**PLAIN_FILES).parquet(folder)
    return measured.get


def complete_batches(spark: SparkSession, path: str) -> list[str]:
    """Names of the deliveries that a reader of the table sees."""
    children = list_children(spark, path)
    if any(n.startswith(CHANGING) for n in children):
        raise FileNotFoundError(f"{path} is being changed, or a change stopped halfway")
    names = [n.removeprefix(BATCH) for n in children if n.startswith(BATCH)]
    return [n for n in names if is_complete(spark, batch_folder(path, n))]


def replace_in_batches(df: DataFrame, path: str, name: str, keys: Sequence[str], scope: Column) -> bool:
    """Put ``df``, as the delivery ``name``, in the place of all rows within ``scope``, a condition on ``keys``.

    The partitions of earlier deliveries in that scope are overwritten by empty
    ones; all others stay as they are. Readers wait until it is done, and a call
    that stopped halfway is simply made again."""
    spark = df.sparkSession
    folder, marker = batch_folder(path, name), f"{path.rstrip('/')}/{CHANGING}-{name}"
    if is_complete(spark, folder) and not path_exists(spark, marker):
        return False
    _touch(spark, marker)
    write_small_folders(spread(df, keys), folder, keys)
    for other in list_children(spark, path):
        if other.startswith(BATCH) and other != f"{BATCH}{name}":
            # At most one row for each partition in the scope.
            old = read_table(spark, f"{path}/{other}", df.schema).where(scope).select(*keys).distinct().collect()
            _empty_partitions(spark, f"{path}/{other}", keys, df.drop(*keys).schema, old)
    _touch(spark, f"{folder}/{REPLACES}")
    fs, hpath = _fs_and_path(spark, marker)
    fs.delete(hpath, False)
    return True


def replaces_others(spark: SparkSession, path: str, name: str) -> bool:
    """True when a delivery took the place of rows of earlier ones."""
    return path_exists(spark, f"{batch_folder(path, name)}/{REPLACES}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """All rows of complete deliveries, or of those with the given ``names``."""
    names = complete_batches(spark, path) if names is None else names
    if not names:
        raise FileNotFoundError(f"no complete delivery under {path}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("basePath", path).parquet(*(batch_folder(path, n) for n in names)).drop("batch")


def read_with_batch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of complete deliveries, with the delivery's name in ``batch``."""
    folders = [batch_folder(path, n) for n in complete_batches(spark, path)]
    named = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    return spark.read.schema(named).option("basePath", path).parquet(*folders)


def rewrite_in_batches(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Replace partitions of deliveries by the rows of ``df``, which names the delivery in ``batch``.

    The rows are stored inside the table first, where no reader looks. A change that
    stopped after that loses nothing: readers wait, and :func:`finish_rewrite` ends it."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{STAGED}")
    _touch(df.sparkSession, f"{path.rstrip('/')}/{REWRITING}")
    finish_rewrite(df.sparkSession, path, keys)


def finish_rewrite(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """End a :func:`rewrite_in_batches` that stopped halfway, if there is one."""
    at = path.rstrip("/")
    if not path_exists(spark, f"{at}/{REWRITING}"):
        return
    staged = spark.read.parquet(f"{at}/{STAGED}")
    _write_partitions(staged, at, ["batch", *keys])
    # One row per delivery; its new marker tells later steps that it changed.
    for row in staged.select("batch").distinct().collect():
        _touch(spark, f"{batch_folder(at, row['batch'])}/{SUCCESS}")
    spark.createDataFrame([], staged.schema).write.mode("overwrite").parquet(f"{at}/{STAGED}")
    fs, hpath = _fs_and_path(spark, f"{at}/{REWRITING}")
    fs.delete(hpath, False)


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """A name that lives as long as a stream's checkpoint, for its deliveries."""
    folder = f"{checkpoint.rstrip('/')}/delivery-name"
    if not list_children(spark, folder):
        _touch(spark, f"{folder}/{uuid.uuid4().hex}")
    return list_children(spark, folder)[0]


def new_run_folder(base: str, prefix: str) -> str:
    """A fresh, unique folder name under ``base`` for one run's tables."""
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
