"""The tree of shared beginnings of conversations.

A node is a sequence of first turns; its members are the conversations that start
with it. Training on the tree instead of the conversations reads each shared
beginning once.

Every conversation gets a chain of digests, one per beginning. A count-min sketch of
all digests, small enough for every task, estimates how often each occurs. It never
estimates too low, so an estimate of one proves that a beginning, and any longer one,
belongs to this conversation alone: these tails become nodes without a shuffle.
Only beginnings that may be shared are grouped exactly.

A node belongs to its smallest member, which also owns the nodes below it on its own
path. Totals over subtrees are therefore sums over each conversation's own nodes,
sent once to every beginning above them; no step goes through the tree by levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampgrid.llm.common import complete_groups, stored

#: Counters of the sketch: a power of two, at most ``MOST_COUNTERS``. With fewer
#: counters than beginnings the result is the same, but fewer tails are proven.
MOST_COUNTERS = 1 << 26
_COUNTERS_EACH = 16
_HASHES = 4
_CHUNK = 1 << 16
_KEY = 16
#: Nodes with more than this share of all members are joined by broadcast; there can
#: be no more than its inverse of them.
_HEAVY_SHARE = 1e-4
_JOINED_IDS = 50_000
_NOTHING = sha256(b"").hexdigest()


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation with the digests of its beginnings, root first."""
    for table in complete_groups(batches, ["conv_id"]):
        rows: list[tuple[int, list[bytes], list[int]]] = []
        for conv_id, said, words in zip(*(table[c].to_pylist() for c in ("conv_id", "said", "words")), strict=True):
            if not rows or rows[-1][0] != conv_id:
                rows.append((conv_id, [bytes(_KEY)], [0]))
            if said is not None:
                keys = rows[-1][1]
                keys.append(blake2b(keys[-1] + said, digest_size=_KEY).digest())
                rows[-1][2].append(words)
        columns = [[r[0] for r in rows], [len(r[1]) - 1 for r in rows], [b"".join(r[1]) for r in rows], [np.array(r[2], "<i4").tobytes() for r in rows]]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "n_turns", "keys", "words"])


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation with the digests of its beginnings and the words of its turns."""
    said = F.concat(F.octet_length(F.coalesce("role", F.lit(""))).cast("string"), F.lit(":"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(said)).alias("said"), words.alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said")
    return stored(rows.mapInArrow(_chained, "conv_id long, n_turns long, keys binary, words binary"), "beginnings")


def _cells(keys: bytes, counters: int) -> np.ndarray:
    """The counters of each digest, one per hash, each in its own part of the sketch."""
    halves = np.frombuffer(keys, "<u8").reshape(-1, 2)
    part = counters // _HASHES
    steps = np.arange(_HASHES, dtype=np.uint64)
    hashes = halves[:, :1] + steps * (halves[:, 1:] | np.uint64(1))
    return (hashes >> np.uint64(20)) % np.uint64(part) + steps * np.uint64(part)


def _sketched(counters: int):
    """Count the digests of a task up to two. ``once`` and ``twice`` are the counters
    that reached one and two, as bits; only parts with any are returned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint8)
        for batch in batches:
            for keys in batch["keys"].to_pylist():
                # A conversation's own digests differ, so its counters grow one hash at a time.
                cells = _cells(keys, counters)
                for column in cells.T:
                    hit, n = np.unique(column, return_counts=True)
                    counts[hit] = np.minimum(counts[hit] + np.minimum(n, 2), 2)
        parts = counts.reshape(-1, min(_CHUNK, counters))
        used = np.flatnonzero(parts.any(axis=1))
        for at in used:
            columns = [pa.array([at], pa.int64()), *(pa.array([np.packbits(parts[at] >= n).tobytes()]) for n in (1, 2))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "once", "twice"])

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches of all tasks, part by part."""
    at, once, twice = None, None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([twice.tobytes()])], ["part", "twice"])

    for batch in batches:
        for part, *bits in zip(*(batch[c].to_pylist() for c in ("part", "once", "twice")), strict=True):
            one, two = (np.frombuffer(b, np.uint8) for b in bits)
            if part != at:
                if at is not None:
                    yield done()
                at, once, twice = part, one, two
            else:
                twice = twice | two | (once & one)
                once = once | one
    if at is not None:
        yield done()


def _screened(paths: DataFrame) -> DataFrame:
    """Keep of each conversation the beginnings that may be shared, as ``heads``."""
    total = paths.agg(F.sum("n_turns") + F.count(F.lit(1))).first()[0] or 0
    counters = min(MOST_COUNTERS, max(_CHUNK, 1 << (_COUNTERS_EACH * total).bit_length()))
    sketches = paths.select("keys").mapInArrow(_sketched(counters), "part long, once binary, twice binary")
    merged = sketches.repartition("part").sortWithinPartitions("part").mapInArrow(_merged, "part long, twice binary")
    shared = np.zeros((counters // _CHUNK, _CHUNK // 8), np.uint8)
    for part, twice in merged.collect():  # at most one bit per counter
        shared[part] = np.frombuffer(twice, np.uint8)
    sketch = paths.sparkSession.sparkContext.broadcast(shared.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        head = pa.struct([("key", pa.binary()), ("words", pa.int64())])
        for batch in batches:
            heads = []
            for keys, words in zip(batch["keys"].to_pylist(), batch["words"].to_pylist(), strict=True):
                cells = _cells(keys, counters)
                single = ~((bits[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1).astype(bool).all(axis=1)
                single[0] = False  # the root is everyone's
                n = int(single.argmax()) if single.any() else len(single)
                counts = np.frombuffer(words, "<i4", n).tolist()
                heads.append([{"key": keys[i * _KEY : (i + 1) * _KEY], "words": counts[i]} for i in range(n)])
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["n_turns"], pa.array(heads, pa.list_(head))], ["conv_id", "n_turns", "heads"])

    schema = "conv_id long, n_turns long, heads array<struct<key:binary,words:long>>"
    return stored(paths.mapInArrow(run, schema), "shared-beginnings")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write neighbouring ids of one node as a single comma-separated text."""
    held: tuple[bytes, int, list[str]] | None = None

    def done() -> pa.RecordBatch:
        key, first, ids = held
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([first], pa.int64()), pa.array([",".join(ids)])], ["key", "first", "ids"])

    for batch in batches:
        for key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if held is None or held[0] != key or len(held[2]) >= _JOINED_IDS:
                if held is not None:
                    yield done()
                held = (key, conv_id, [])
            held[2].append(str(conv_id))
    if held is not None:
        yield done()


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, read in order and never held together."""
    at, state = None, None
    for batch in batches:
        found = []
        for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if key == at:
                state.update(b"," + ids.encode())
                continue
            if at is not None:
                found.append((at, state.hexdigest()))
            at, state = key, sha256(ids.encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["key", "ends_sha256"])
    if at is not None:
        yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])


def _ends(heads: DataFrame) -> DataFrame:
    """For each possibly shared beginning that is a whole conversation, the digest of
    these conversations' ids. A very common conversation's ids are first joined into
    long texts by many tasks."""
    whole = heads.where(F.size("heads") > F.col("n_turns")).select(F.element_at("heads", -1).getField("key").alias("key"), "conv_id")
    texts = whole.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_joined_ids, "key binary, first long, ids string")
    return texts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_digested, "key binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of beginnings.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may
    list further ids, of conversations without turns. Turns stand by ``turn`` (null
    first), equal ones by a digest of what is said. Null roles and texts are empty.
    Turns without a ``conv_id`` belong to no conversation and are left out.

    ``conv_id`` and ``depth`` name a node: its smallest member and how many turns it
    has. ``parent_conv_id`` is the parent's ``conv_id``, ``n_convs`` the number of
    members, ``n_children`` that of nodes one turn longer, ``n_leaves`` that of nodes
    without children in the subtree. ``saved_tokens`` counts the words that the subtree
    saves: those of each node's last turn, once for every member but the first.
    ``ends_sha256`` is the digest of the ids of members that end here, ascending,
    joined by commas. No conversations give no nodes.
    """
    heads = _screened(beginnings(turns, conversations))
    rows = heads.select("conv_id", "n_turns", F.posexplode("heads").alias("depth", "head"))
    nodes = stored(rows.groupBy("head.key").agg(
        F.max("depth").cast("long").alias("depth"), F.max("head.words").alias("words"), F.count(F.lit(1)).alias("n_convs"),
        F.min("conv_id").alias("owner"), F.max("n_turns").alias("longest"),
    ).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "shared-nodes")

    # Each conversation's own nodes: from ``top`` down to its last turn, if any.
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("depth").alias("first"), F.sum("saved").alias("own_saved"), F.max(F.col("longest") == F.col("depth")).alias("closed")
    )
    tail = F.col("n_turns") >= F.size("heads")
    chains = heads.join(owned, "conv_id", "left").where(tail | F.col("first").isNotNull()).select(
        "conv_id", "n_turns", "heads", F.coalesce("first", F.size("heads").cast("long")).alias("top"),
        F.coalesce("own_saved", F.lit(0)).alias("own_saved"), (tail | F.col("closed")).cast("long").alias("leaf"),
    ).withColumn("above", F.get("heads", F.col("top").cast("int") - 1).getField("key"))
    chains = _with_parents(stored(chains, "own-nodes"), nodes)

    # What a conversation's own nodes add to the beginnings above them.
    higher = chains.where("top > 0").select("top", "own_saved", "leaf", F.posexplode(F.slice("heads", F.lit(1), F.col("top").cast("int"))).alias("depth", "head"))
    added = higher.groupBy("head.key").agg(
        F.sum("own_saved").alias("saved_below"), F.sum("leaf").alias("leaves_below"), F.count_if(F.col("depth") == F.col("top") - 1).alias("branches")
    )
    downwards = Window.partitionBy("owner").orderBy(F.col("depth").desc())
    shared = (
        nodes.withColumn("own_saved", F.sum("saved").over(downwards))
        .join(chains.select(F.col("conv_id").alias("owner"), "n_turns", "top", "leaf", "parent"), "owner")
        .join(added, "key", "left").join(_ends(heads), "key", "left")
    )
    count = lambda name: F.coalesce(F.col(name), F.lit(0))
    shared = shared.select(
        F.col("owner").alias("conv_id"), "depth", F.when(F.col("depth") > F.col("top"), F.col("owner")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs", ((F.col("n_turns") > F.col("depth")).cast("long") + count("branches")).alias("n_children"),
        (F.col("leaf") + count("leaves_below")).alias("n_leaves"), (F.col("own_saved") + count("saved_below")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"),
    )
    tails = chains.where(tail).select("conv_id", "n_turns", "top", "parent", F.explode(F.sequence(F.size("heads").cast("long"), "n_turns")).alias("depth"))
    last = F.col("depth") == F.col("n_turns")
    one = F.lit(1).cast("long")
    tails = tails.select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
        one.alias("n_convs"), (~last).cast("long").alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(_NOTHING)).alias("ends_sha256"),
    )
    return shared.unionByName(tails)


def _with_parents(chains: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the owner of the node above each conversation's own ones as ``parent``.

    Most conversations may hang below a few nodes, so these are broadcast.
    """
    members = nodes.agg(F.sum("n_convs")).first()[0] or 0
    owners = nodes.select(F.col("key").alias("above"), F.col("owner").alias("parent"), (F.col("n_convs") > members * _HEAVY_SHARE).alias("heavy"))
    first = chains.join(F.broadcast(owners.where("heavy").drop("heavy")), "above", "left")
    rest = first.where("parent is null and above is not null").drop("parent").join(owners.where("not heavy").drop("heavy"), "above")
    return first.where("parent is not null or above is null").unionByName(rest)
