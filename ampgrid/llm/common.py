"""Stored intermediates, sorted-group streaming and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampgrid.session import checkpoint_dir, new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start
    from files, so a lost executor repeats no earlier work."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to Python in the jobs run within.

    For steps whose rows are long or grow in Python: what a task holds goes with
    the batch, on both sides.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


#: Keys with more than this share of all rows count as heavy. There can be no more of
#: them than its inverse, so they fit a broadcast.
HEAVY_SHARE = 1e-4


def with_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Join each row to its key's value, whatever share of the rows one key has.

    ``values`` has one row for each key of ``rows`` and the number ``n`` of its rows.
    Heavy keys are joined where their rows are, the others by shuffle.
    """
    total = values.agg(F.sum("n")).first()[0] or 0
    heavy = F.col("n") > total * HEAVY_SHARE
    few = F.broadcast(values.where(heavy).drop("n"))
    rest = rows.join(few.select(key), key, "left_anti").join(values.where(~heavy).drop("n"), key)
    return rows.join(few, key).unionByName(rest)


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_starts(columns: list[np.ndarray]) -> np.ndarray:
    """Row numbers at which any of the (sorted) key columns changes, 0 first."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for c in columns:
        changed[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(changed)


def complete_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by integer ``keys`` so that no group is cut."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        start = int(group_starts(columns)[-1])
        first = tuple(c[0] for c in columns)
        if start == 0 and held and first != last:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        elif start > 0:
            yield pa.Table.from_batches([*held, batch.slice(0, start)]).combine_chunks()
            held = []
        held.append(batch.slice(start))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member number of each of ``n`` members' component, given links a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(before, root):
            break
        open_ = root[a] != root[b]
        a, b = (a[open_], b[open_]) if open_.any() else (a[:0], b[:0])
    while not np.array_equal(root, root[root]):
        root = root[root]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph.

    ``links`` has two long columns ``a`` and ``b``. Returns ``id`` and
    ``component`` (the smallest id reachable) for every linked id. Each round
    hangs the neighbours of an id under the smallest of them, until every id
    hangs under its component's smallest alone; rounds are logarithmic in
    practice and every round reads stored files.
    """
    edges = stored(_below(links), "links")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        hung = both.join(low, "a")
        larger = _below(hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        hung = larger.join(low, "a")
        edges = stored(
            _below(hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.toDF("a", "b"))),
            "links",
        )
    roots = edges.toDF("id", "component")
    return roots.unionByName(roots.select(F.col("component").alias("id"), "component").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether each id is either a smallest one or linked to one such id only."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("id"), F.lit(0).alias("up")))
    open_ = ends.groupBy("id").agg(((F.sum("up") > 0) & (F.count(F.lit(1)) > 1)).alias("open"))
    return not open_.agg(F.max("open")).first()[0]


def _below(links: DataFrame) -> DataFrame:
    """Distinct links, the larger id first, no self links."""
    return (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``doc``, beside its ``doc_id``.

    Steps that add to documents join by this id and keep ``doc`` apart, so
    columns of any name pass through. A row without an id gets one from its
    text, beyond the ids in use.
    """
    own = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 1)
    return docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("long"), own).alias("doc_id"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once for each row."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Longest runs of characters other than space, tab and line ends."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
