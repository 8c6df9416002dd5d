"""Remove passages that occur more than once, down to the byte.

A string of ``length`` bytes is repeated if it starts anywhere else as well.
Every such window holds an anchor, its byte string of fixed length with the
smallest hash, and equal windows hold the same one. So neighbouring windows
with one anchor travel as one row, most of which meet no other row. Where the
windows around an anchor are alike everywhere, all are repeated. Where they
differ, as at the ends of a shared passage, their texts are put together and
the order of their suffixes brings equal windows side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampgrid.llm.common import complete_groups, group_starts, shuffle_width, stored
from ampgrid.llm.shingles import mixed, text_slices
from ampgrid.llm.suffix_groups import suffix_order

LENGTH = 200
#: Different surroundings of one anchor that a single task sorts. Those of more
#: frequent anchors are counted window by window, spread over all tasks.
_MOST_REGIONS = 4096
#: Suffixes are ordered in portions that fit a processor's cache.
_PORTION = 8_000
_SLICE = 1 << 20
_BASE = 0xD1342543DE82EF95


def _gram_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of the strings of each length that start at each byte."""
    powers = {1: (mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[data], _BASE)}
    size = 1
    while 2 * size <= max(lengths):
        h, base = powers[size]
        powers[2 * size] = (h[:-size] * np.uint64(base) + h[size:], base * base % 2**64)
        size *= 2
    found = []
    for length in lengths:
        total, at = np.zeros(len(data) - length + 1, np.uint64), 0
        for size, (h, base) in sorted(powers.items(), reverse=True):
            if length & size:
                total = total * np.uint64(base) + h[at : at + len(total)]
                at += size
        found.append(mixed(total))
    return found


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    size, n = 1, len(values) - width + 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


def _regions(length: int):
    """Rows of windows that share an anchor: start, number, anchor, content."""
    anchor_length = max(1, length * 8 // 25)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row, data, offsets in text_slices(batch["text"], _SLICE):
                if len(data) < length:
                    continue
                grams, windows = _gram_hashes(data, (anchor_length, length))
                anchors = _window_minima(grams, length - anchor_length + 1)
                at = np.arange(len(windows))
                owner = np.searchsorted(offsets, at, side="right") - 1
                # An anchor that recurs starts anew, so text that repeats itself does too.
                passed = np.zeros(len(at), np.int64)
                passed[1:] = np.cumsum(grams[: len(at) - 1] == anchors[:-1])
                inside = at + length <= offsets[owner + 1]
                at, anchors, owner, windows, passed = (x[inside] for x in (at, anchors, owner, windows, passed))
                if not len(at):
                    continue
                starts = group_starts([owner, anchors, passed])
                counts = np.diff(starts, append=len(at))
                place = np.arange(len(at)) - np.repeat(starts, counts)
                content = np.add.reduceat(mixed(windows + place.astype(np.uint64)), starts)
                columns = [
                    ids[row + owner[starts]], at[starts] - offsets[owner[starts]], counts,
                    anchors[starts].view(np.int64), content.view(np.int64),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n", "anchor", "region"])

    return run


def _repeated_windows(texts: list[bytes], counts: list[int], uses: list[int], length: int) -> list[np.ndarray]:
    """For each region, which of its windows occur twice in all of them."""
    whole = b"".join(texts)
    starts = np.cumsum([0, *map(len, texts)])
    window = np.zeros(len(whole) + 1, bool)
    for start, n in zip(starts, counts, strict=False):
        window[start : start + n] = True
    order = np.array(suffix_order(whole), np.int64)
    order = order[window[order]]
    twice = np.zeros(len(whole), bool)
    last = None
    for at in order.tolist():
        text = whole[at : at + length]
        if last is not None and text == last[1]:
            twice[at] = twice[last[0]] = True
        last = at, text
    found = [twice[start : start + n] for start, n in zip(starts, counts, strict=False)]
    return [np.ones(n, bool) if k > 1 else f for f, n, k in zip(found, counts, uses, strict=True)]


def _sorter(length: int):
    """Repeated windows of regions with the same anchor, as spans of bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_groups(batches, ["anchor"]):
            starts = [*group_starts([table["anchor"].to_numpy()]), table.num_rows]
            size = np.cumsum([0, *(len(t) for t in table["content"].to_pylist())])
            begin = 0
            for a, end in zip(starts[1:], [*starts[2:], None], strict=True):
                if end is not None and size[end] - size[begin] <= _PORTION:
                    continue
                part = table.slice(begin, a - begin)
                begin = a
                spans = []
                found = _repeated_windows(part["content"].to_pylist(), part["n"].to_pylist(), part["uses"].to_pylist(), length)
                for doc_id, start, twice in zip(part["doc_id"].to_pylist(), part["start"].to_pylist(), found, strict=True):
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], twice.view(np.int8), [0]])))
                    spans += [(doc_id, start + b, start + e - 1 + length) for b, e in edges.reshape(-1, 2).tolist()]
                if spans:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*spans, strict=True)], ["doc_id", "start", "end"])

    return run


def _windows(length: int):
    """Every window of a region by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, start, uses, content in zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "uses", "content")), strict=True):
                hashes = _gram_hashes(np.frombuffer(content, np.uint8), (length,))[0].view(np.int64)
                n = len(hashes)
                columns = [pa.array(hashes), pa.array(np.full(n, doc_id)), pa.array(start + np.arange(n)), pa.array(np.full(n, uses))]
                yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "start", "uses"])

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Bytes covered by strings of ``length`` bytes that start anywhere else too.

    Returns ``doc_id``, ``start`` and ``end`` (exclusive) in bytes of the UTF-8
    text; spans may overlap. Matches never cross documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    regions = stored(docs.mapInArrow(_regions(length), "doc_id long, start long, n long, anchor long, region long"), "regions")
    anchors = regions.groupBy("anchor").agg(F.count(F.lit(1)).alias("found"), F.min("region").alias("low"), F.max("region").alias("high"))
    shared = anchors.where("found > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ"))
    met = stored(regions.join(shared.hint("merge"), "anchor"), "anchors")
    kinds = stored(
        met.where("differ").groupBy("anchor", "region")
        .agg(F.count(F.lit(1)).alias("uses"), F.min(F.struct("doc_id", "start", "n")).alias("at")),
        "regions",
    )
    whole = met.where("not differ").select("doc_id", "start", "n").unionByName(
        met.where("differ").join(kinds.where("uses > 1").select("anchor", "region"), ["anchor", "region"]).select("doc_id", "start", "n")
    )
    frequent = kinds.groupBy("anchor").count().select("anchor", (F.col("count") > _MOST_REGIONS).alias("frequent"))
    wanted = (
        kinds.join(frequent, "anchor").groupBy("at.doc_id")
        .agg(F.collect_list(F.struct("anchor", "uses", "frequent", "at.start", "at.n")).alias("regions"))
    )
    cut = F.transform("regions", lambda r: r.withField(
        "content", F.substring(F.col("text").cast("binary"), (r.start + 1).cast("int"), (r.n + length - 1).cast("int"))
    ))
    texts = stored(docs.dropDuplicates(["doc_id"]).join(wanted.hint("merge"), "doc_id").select("doc_id", F.inline(cut)), "regions")
    sorted_out = (
        texts.where("not frequent")
        .repartition(shuffle_width(docs.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_sorter(length), "doc_id long, start long, end long")
    )
    windows = texts.where("frequent").mapInArrow(_windows(length), "window long, doc_id long, start long, uses long")
    twice = windows.groupBy("window").agg(F.sum("uses").alias("found")).where("found > 1").select("window")
    counted = windows.join(twice, "window").select("doc_id", "start", (F.col("start") + length).alias("end"))
    return whole.select("doc_id", "start", (F.col("start") + F.col("n") - 1 + length).alias("end")).unionByName(sorted_out).unionByName(counted)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
        rows = []
        for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
            kept, at, removed, n = [], 0, 0, 0
            end = -1
            for span in spans or ():
                if span["start"] > end:
                    kept.append(text[at : span["start"]])
                    n += 1
                    end = span["start"]
                removed += max(0, span["end"] - end)
                at = end = max(end, span["end"])
            rows.append((doc_id, len(text), removed, n, b"".join([*kept, text[at:]])))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut all repeated passages out of every document, first occurrences too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (longest removed
    runs) and ``kept``, the remaining bytes; a cut may fall within a character.
    Null texts are empty. A row that repeats an id must repeat its text, which
    then counts as repeated.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    found = docs.select(F.col("doc_id").cast("long"), text).join(spans.hint("merge"), "doc_id", "left")
    return found.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def corpus_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 200 repeated bytes."""
    found = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
