"""Exact similarity join of documents on the Jaccard similarity of word n-grams.

Two sets that are similar enough share a token within a short prefix under
*any* global token order, so a pair is a candidate only if its prefixes meet
under every one of several orders:

1. The first order sorts tokens by hash with the most common ones last. Its
   prefixes are dealt out by token, and documents that meet there are compared
   by size and by a parity sketch, whose differing bits can't outnumber the
   differing tokens. Large sets are first split by hash range: one of the
   ranges must be as similar as the whole.
2. Candidates that may reach each other come together once, with their texts.
   Prefixes under the further orders are intersected there, and the pairs left
   are verified by counting their common tokens.

No step emits all pairs of a group: a group's links leave a task as one edge
from each member to the smallest one it reaches. Groups too large for a task
are cut into chunks, and each pair of chunks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampgrid.llm.common import (
    complete_groups,
    connected_components,
    group_starts,
    local_roots,
    shuffle_width,
    stored,
    whole_rows,
    with_values,
)
from ampgrid.llm.shingles import mixed, shingle_sets

#: The most common prefix tokens that are moved to the end of the first order.
#: Any number gives the same result; it bounds what every task is sent.
COMMON_TOKENS = 100_000
_COMMON_FROM = 32
_CHUNK_ROWS = 1_000
_CHUNK_SHINGLES = 500_000
#: Tokens of a hash range, so few that a sketch of 64 bits tells ranges apart.
_RANGE_TOKENS = 64
#: Multipliers that define the further token orders.
ORDERS = (0xA0761D6478BD642F, 0xE7037ED1A0B428DB)


def near_copy_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have a Jaccard
    similarity of at least ``percent`` %, and group them by reachability.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links. Words ignore the case
    of A-Z. Texts shorter than ``width`` words count as one shingle. Null,
    empty and blank texts have no shingles and form their own group. Repeated
    texts are compared once; other columns are ignored. Rows that repeat an id
    with another text are compared by their own texts. A text that occurs only
    in rows without an id is grouped with exact copies alone.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles = stored(docs.mapInArrow(_profiler(width), "doc_id long, n_shingles long, key long"), "profiles")
    common = _common_tokens(docs, width, percent)
    entries = docs.select("text").mapInArrow(_prefixer(width, percent, common), _ENTRY)
    n = shuffle_width(docs.sparkSession)
    met = (
        entries.repartition(n, "token", "tile")
        .sortWithinPartitions("token", "tile", "key")
        .mapInArrow(_meeter(percent), "a long, b long")
    )
    clusters = connected_components(met)
    members = stored(
        profiles.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
        .join(clusters.withColumnRenamed("id", "key"), "key"),
        "clusters",
    )
    chunks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / _CHUNK_ROWS, F.sum("n") / _CHUNK_SHINGLES)).alias("chunks")
    )
    placed = (
        members.join(chunks, "component")
        .withColumn("chunk", F.pmod(F.xxhash64("key"), "chunks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .withColumn("tile", F.greatest("chunk", "other") * F.col("chunks") + F.least("chunk", "other"))
        .select("doc_id", "key", "component", "tile")
    )
    links = (
        docs.join(placed.hint("merge"), "doc_id")
        .repartition(n, "component", "tile")
        .sortWithinPartitions("component", "tile")
        .mapInArrow(_verifier(width, percent), "a long, b long")
    )
    groups = connected_components(links).withColumnRenamed("id", "key").withColumnRenamed("component", "root")
    # Each text's group first, then each row's text: both may be shared by very many.
    texts = profiles.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("copies"))
    texts = stored(texts.join(groups, "key", "left").withColumn("root", F.coalesce("root", "key")), "texts")
    lowest = texts.groupBy("root").agg(F.min("lowest").alias("component_id"), F.count(F.lit(1)).alias("n"))
    named = stored(with_values(texts, lowest, "root").select("key", "component_id", F.col("copies").alias("n")), "groups")
    found = with_values(profiles.where("key is not null"), named, "key")
    return found.unionByName(profiles.where("key is null"), allowMissingColumns=True).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_first_of_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep, of each group of near copies, the document with the smallest id.

    Repeated rows of that id all stay; documents without words stay.
    """
    rows = whole_rows(docs)
    groups = near_copy_groups(rows.select("doc_id", "doc.text"), width, percent)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return rows.join(copies, "doc_id", "left_anti").select("doc.*")


_ENTRY = "token long, tile int, key long, n int, parity long"


def _set_key(tokens: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).astype(np.int64))


def _profiler(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_key(s) if len(s) else None) for s in shingle_sets(batch["text"], width)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.int64())],
                ["doc_id", "n_shingles", "key"],
            )

    return run


def prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    """Tokens of a set of ``n`` of which any similar enough set has one as well."""
    return n - -(-n * percent // 100) + 1


def _ranges(sets: list[np.ndarray], percent: int, common: np.ndarray) -> Iterator[tuple]:
    """First-order prefixes of the hash ranges of each set.

    The number of ranges is a power of two that follows the set's size. Near
    the limits a set is also split as its largest or smallest partner would be.
    Yields row numbers of prefix tokens within flat arrays of tokens, set
    numbers, range starts, range sizes and the range of each token.
    """
    sizes = np.array([len(s) for s in sets])
    levels = lambda n: np.ceil(np.log2(np.maximum(1, n / _RANGE_TOKENS))).astype(np.int64)
    low, high = levels(-(-sizes * percent // 100)), levels(sizes * 100 // percent)
    for level in range(int(low.min(initial=0)), int(high.max(initial=0)) + 1):
        chosen = np.flatnonzero((low <= level) & (level <= high) & (sizes > 0))
        if not len(chosen):
            continue
        tokens = np.concatenate([sets[i] for i in chosen])
        owner = np.repeat(chosen, sizes[chosen])
        part = tokens >> np.uint64(64 - level) if level else np.zeros(len(tokens), np.uint64)
        starts = group_starts([owner, part])
        counts = np.diff(starts, append=len(tokens))
        at = np.repeat(np.arange(len(starts)), counts)
        late = np.isin(_level_token(tokens, level), common) if len(common) else np.zeros(len(tokens), bool)
        before = np.cumsum(~late) - ~late
        rank = before - before[starts][at]
        own = np.bincount(at, ~late, len(starts)).astype(np.int64)
        rank[late] = (np.arange(len(tokens)) - starts[at] - rank + own[at])[late]
        yield level, np.flatnonzero(rank < prefix_length(counts, percent)[at]), tokens, owner, starts, counts, at


def _common_tokens(docs: DataFrame, width: int, percent: int) -> list[tuple[int, int]]:
    """The most common prefix tokens of all documents, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {s.tobytes(): s for s in shingle_sets(batch["text"], width)}
            found = [
                _level_token(tokens[rows], level)
                for level, rows, tokens, *_ in _ranges(list(seen.values()), percent, np.zeros(0, np.uint64))
            ]
            if found:
                tokens, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

    counts = docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= _COMMON_FROM).orderBy(F.desc("n"), "token").limit(COMMON_TOKENS)
    return [(r.token, r.n) for r in top.collect()]


def _level_token(tokens: np.ndarray, level: int) -> np.ndarray:
    """Only sets split alike may meet."""
    return tokens ^ np.uint64(level)


def _prefixer(width: int, percent: int, common: list[tuple[int, int]]):
    known = np.array([t for t, _ in common], np.int64).view(np.uint64)
    chunks = np.array([n for _, n in common], np.int64) // _CHUNK_ROWS + 1
    order = np.argsort(known)
    known, chunks = known[order], chunks[order]

    def entries(sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.array([_set_key(s) for s in sets], np.int64)
        for level, rows, tokens, owner, starts, counts, at in _ranges(sets, percent, known):
            parity = np.bitwise_xor.reduceat(np.uint64(1) << (tokens & np.uint64(63)), starts)
            token, key, part = _level_token(tokens[rows], level), keys[owner[rows]], at[rows]
            tile = np.zeros(len(rows), np.int32)
            if len(known):
                place = np.minimum(np.searchsorted(known, token), len(known) - 1)
                m = np.where(known[place] == token, chunks[place], 1)
                copy = np.repeat(np.arange(len(rows)), m)
                other = np.arange(len(copy)) - np.repeat(np.cumsum(m) - m, m)
                m, token, key, part = m[copy], token[copy], key[copy], part[copy]
                mine = (mixed(key.view(np.uint64)) % m.astype(np.uint64)).astype(np.int64)
                tile = (np.maximum(mine, other) * m + np.minimum(mine, other)).astype(np.int32)
            columns = [token.view(np.int64), tile, key, counts[part].astype(np.int32), parity[part].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "tile", "key", "n", "parity"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bytes, np.ndarray] = {}
            held = 0
            for s in shingle_sets(batch["text"], width):
                if len(s) and (name := xxhash.xxh3_128_digest(s.tobytes())) not in seen:
                    seen[name] = s
                    held += len(s)
                if held > _CHUNK_SHINGLES:
                    yield from entries(list(seen.values()))
                    seen, held = {}, 0
            if seen:
                yield from entries(list(seen.values()))

    return run


def _star(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links between places of ``ids`` as one edge from each to its smallest."""
    ids, places = np.unique(ids, return_inverse=True)
    root = local_roots(len(ids), places[a], places[b])
    far = np.flatnonzero(root != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(ids[root[far]])], ["a", "b"])


def _meeter(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_groups(batches, ["token", "tile"]):
            token, tile, key, n, parity = (table[c].to_numpy() for c in ("token", "tile", "key", "n", "parity"))
            once = group_starts([token, tile, key])
            token, tile, key, n, parity = (c[once] for c in (token, tile, key, n, parity.view(np.uint64)))
            ends = np.append(group_starts([token, tile])[1:], len(key))
            left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(key)) - 1
            rows, found, step = np.flatnonzero(left > 0), [], 0
            while len(rows):
                step += 1
                to = rows + step
                total = n[rows].astype(np.int64) + n[to]
                differ = np.maximum(np.bitwise_count(parity[rows] ^ parity[to]).astype(np.int64), np.abs(n[rows] - n[to]))
                near = differ * (100 + percent) <= (100 - percent) * total
                found.append((rows[near], to[near]))
                rows = rows[left[rows] > step]
            if found:
                a, b = (np.concatenate(x) for x in zip(*found, strict=True))
                if len(a):
                    yield _star(key, a, b)

    return run


def _verifier(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_groups(batches, ["component", "tile"]):
            starts = group_starts([table["component"].to_numpy(), table["tile"].to_numpy()])
            for start, end in zip(starts, [*starts[1:], table.num_rows], strict=True):
                part = table.slice(start, end - start)
                keys, sets = part["key"].to_numpy(), list(shingle_sets(part["text"].combine_chunks(), width))
                # Where an id repeats with another text, that text came along.
                own = [i for i, s in enumerate(sets) if len(s) and _set_key(s) == keys[i]]
                a, b = similar_pairs([sets[i] for i in own], percent) if len(own) > 1 else ((), ())
                if len(a):
                    yield _star(keys[own], a, b)

    return run


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose similarity is at least ``percent`` %.

    Pairs must share a prefix token under each of the further orders; those
    that do are verified by their whole sets.
    """
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    candidate = np.ones((len(sets), len(sets)), bool)
    for order in ORDERS:
        by = np.lexsort((mixed(tokens ^ np.uint64(order)), owner))
        rank = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        head = by[rank < prefix_length(sizes, percent)[owner]]
        candidate &= _common_counts(tokens[head], owner[head], len(sets)) > 0
    common = _common_counts(tokens, owner, len(sets)) if np.triu(candidate, 1).any() else np.zeros(candidate.shape)
    union = sizes[:, None] + sizes[None, :] - common
    return np.nonzero(np.triu(candidate & (100 * common >= percent * union), 1))


def _common_counts(tokens: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of tokens that each two of ``n`` sets share, in blocks of tokens."""
    _, column, uses = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = uses > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    column, owner = number[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total, block = np.zeros((n, n), np.float32), 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, block):
        start, end = np.searchsorted(column, (first, first + block))
        hit = np.zeros((n, min(block, int(column[-1]) + 1 - first)), np.float32)
        hit[owner[start:end], column[start:end] - first] = 1
        total += hit @ hit.T
    return total


def corpus_near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-copy groups of all documents: three-word shingles, 90 % similar."""
    return near_copy_groups(spark.read.parquet(f"{tables}/documents.parquet"), width=3, percent=90)
