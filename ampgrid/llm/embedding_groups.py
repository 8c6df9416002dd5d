"""Near-duplicate vectors by cosine, compared tile by tile in PCA order.

Unit vectors are rotated so that the leading dimensions carry most of the
variance. Vectors whose leading coordinates lie too far apart can't be similar,
so only tiles of neighbouring cells meet. Within a pair of tiles the products
of leading dimensions are summed first; what the remaining dimensions can add
is at most the product of the two suffix norms, and vectors that can't reach the
threshold with anything are dropped before the next dimensions. Those left are
judged by the products of the vectors as given, not as rotated.

Each length of vectors has axes and tiles of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampgrid.llm.common import complete_groups, connected_components, group_starts, local_roots, shuffle_width, stored

#: Bytes of vectors in a tile. Two tiles meet in one task, block by block.
_TILE_BYTES = 16 << 20
_ROWS = 4096
_BLOCK = 16
#: Allowance for rounding in bounds; the decision itself uses whole products.
_SLACK = 1e-9


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, and group them.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns per row ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable) and ``kept`` (whether it is that one). Vectors link only with
    others of their length; those that are null, empty, zero, or that hold null
    or non-finite components, and those without an id, link with nothing. Equal
    vectors are compared once. Repeated rows come back as often as they occur and
    are links of each other; different vectors under one id share its links.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    fine = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    valid = vectors.where(fine).withColumn("key", F.xxhash64("embedding"))
    members = stored(valid.select("vec_id", "key"), "vector-keys")
    distinct = stored(
        valid.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.first("key").alias("key"), F.count(F.lit(1)).alias("copies")),
        "vectors",
    )
    axes = _principal_axes(distinct)
    # The leading coordinates of unit vectors give each length a fixed number of cells.
    cells = distinct.select("embedding").mapInArrow(_cells(axes, threshold), "cell long").groupBy("cell").count().toArrow()
    tiles = _tiles(cells["cell"].to_numpy(), cells["count"].to_numpy())
    met = stored(
        distinct.mapInArrow(_dealer(axes, threshold, tiles), "one long, other long, tile long, id long, copies long, point binary")
        .repartition(shuffle_width(vectors.sparkSession), "one", "other")
        .sortWithinPartitions("one", "other")
        .mapInArrow(_comparer(axes, threshold), "id long, n long, root long"),
        "vector-links",
    )
    links = met.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(met.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("component", "low")
    known = distinct.select("id", "key", "copies").join(links, "id", "left").join(groups, "id", "left")
    known = known.select("key", F.coalesce("low", "id").alias("low"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = members.join(known, "key").select("vec_id", "n_links", F.col("low").alias("component_id"))
    alone = vectors.where(~fine).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Parts of batches whose vectors are equally long, with that length."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for length in np.unique(lengths).tolist():
            yield length, batch.take(pa.array(np.flatnonzero(lengths == length)))


def _units(batch: pa.RecordBatch) -> np.ndarray:
    points = batch["embedding"].flatten().to_numpy().reshape(batch.num_rows, -1)
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Orthonormal axes by falling variance for each length, from sums over all vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for length, batch in _by_length(batches):
            points = _units(batch)
            totals[length] = totals.get(length, 0) + points.T @ points
        for length, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, length)), pa.array(np.arange(total.size)), pa.array(total.ravel())], ["length", "place", "value"])

    sums = vectors.select("embedding").mapInArrow(run, "length long, place long, value double").groupBy("length", "place").agg(F.sum("value").alias("value")).toArrow()
    lengths, places, values = (sums[c].to_numpy() for c in ("length", "place", "value"))
    axes = {}
    for length in np.unique(lengths).tolist():
        total = np.zeros(length * length)
        total[places[lengths == length]] = values[lengths == length]
        axes[length] = np.linalg.eigh(total.reshape(length, length))[1][:, ::-1].copy()
    return axes


#: Leading coordinates that cells may divide.
_LEAD = 4
#: More than the cells along one coordinate, and than the tiles of one cell.
_SIDE = 1 << 5
_CHUNKS = 1 << 24
_STEPS = _SIDE ** np.arange(_LEAD)[::-1]


def _grid(points: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each rotated vector, numbered apart for each length, and its place
    within the cell from 0 to 1. Cells are at least as wide as similar vectors
    can lie apart in one coordinate."""
    width = max(np.sqrt(max(2 - 2 * threshold, 0)), 0.125) + _SLACK
    lead = np.zeros((len(points), _LEAD))
    lead[:, : points.shape[1]] = points[:, :_LEAD]
    place = (lead + 1) / width + 1
    cell = np.floor(place)
    return points.shape[1] * _SIDE**_LEAD + cell.astype(np.int64) @ _STEPS, place - cell


def _cells(axes: dict[int, np.ndarray], threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in _by_length(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_grid(_units(batch) @ axes[length], threshold)[0])], ["cell"])

    return run


def _moves(lead: int) -> np.ndarray:
    """Steps to a cell itself and to its neighbours along ``lead`` coordinates."""
    steps = np.array(list(product((-1, 0, 1), repeat=lead)))
    return np.pad(steps, ((0, 0), (0, _LEAD - lead)))


def _at(cells: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Value of each cell, 0 where there is no such cell."""
    at = np.minimum(np.searchsorted(known, cells), len(known) - 1)
    return np.where(known[at] == cells, values[at], 0)


def _tiles(cells: np.ndarray, counts: np.ndarray) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vectors: how many leading coordinates divide its cells,
    those cells, and the number of tiles of each.

    More coordinates keep more vectors apart, but give each cell more neighbours to
    send copies to. Comparing a thousand pairs takes about as long as sending a copy.
    """
    found = {}
    lengths = cells // _SIDE**_LEAD
    for length in np.unique(lengths).tolist():
        own, n = cells[lengths == length], counts[lengths == length]
        layouts = []
        for lead in range(1, _LEAD + 1):
            merged = _SIDE ** (_LEAD - lead)
            known, place = np.unique(own // merged * merged, return_inverse=True)
            size = np.bincount(place, n)
            tiles = np.ceil(size * length * 8 / _TILE_BYTES).astype(np.int64)
            near = [known + move @ _STEPS for move in _moves(lead)]
            cost = sum(size @ (_at(cells, known, tiles) + _at(cells, known, size) / 2000) for cells in near)
            layouts.append((cost, lead, known, tiles))
        found[length] = min(layouts, key=lambda x: x[:2])[1:]
    return found


def _dealer(axes: dict[int, np.ndarray], threshold: float, tiles: dict[int, tuple[int, np.ndarray, np.ndarray]]):
    """Send each vector to every pair of tiles it takes part in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in _by_length(b.slice(i, 1024) for b in batches for i in range(0, b.num_rows, 1024)):
            units = _units(batch)
            lead, known, count = tiles[length]
            cell, place = _grid(units @ axes[length], threshold)
            cell = cell // _SIDE ** (_LEAD - lead) * _SIDE ** (_LEAD - lead)
            # Ids are spread over a cell's tiles by a fixed odd multiplier.
            mixed = (batch["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            mine = cell * _CHUNKS + mixed.astype(np.int64) % _at(cell, known, count)
            sent = pa.RecordBatch.from_arrays([pa.array(mine), batch["id"], batch["copies"], pa.array([u.tobytes() for u in units], pa.binary())], ["tile", "id", "copies", "point"])
            for move in _moves(lead):
                # Similar vectors lie within a cell's width of each other, so of each other's cells.
                gap = np.where(move > 0, 1 - place, np.where(move < 0, place, 0))
                near = cell + move @ _STEPS
                there = np.where((gap**2).sum(axis=1) <= 1 + _SLACK, _at(near, known, count), 0)
                for chunk in range(there.max()):
                    rows = np.flatnonzero(there > chunk)
                    tile = near[rows] * _CHUNKS + chunk
                    pair = [pa.array(np.minimum(mine[rows], tile)), pa.array(np.maximum(mine[rows], tile))]
                    yield pa.RecordBatch.from_arrays([*pair, *sent.take(pa.array(rows)).columns], ["one", "other", *sent.schema.names])

    return run


def reachable(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of either side that may still have a partner on the other, found by
    leading dimensions and suffix norms."""
    rows, columns = np.arange(len(left)), np.arange(len(right))
    sums = np.zeros((len(left), len(right)))
    for at in range(0, left.shape[1] - _BLOCK, _BLOCK):
        sums += left[rows, at : at + _BLOCK] @ right[columns, at : at + _BLOCK].T
        rest = [np.linalg.norm(side[own, at + _BLOCK :], axis=1) for side, own in ((left, rows), (right, columns))]
        open_ = sums + np.outer(*rest) >= threshold - _SLACK
        stay, meet = open_.any(axis=1), open_.any(axis=0)
        rows, columns = rows[stay], columns[meet]
        if not len(rows):
            break
        if not stay.all() or not meet.all():
            sums = sums[np.ix_(stay, meet)]
    return rows, columns


def _comparer(axes: dict[int, np.ndarray], threshold: float):
    def compare(ids: np.ndarray, copies: np.ndarray, points: np.ndarray, rotated: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch | None:
        """Links between two blocks of rows, or within one if both are the same."""
        rows, columns = reachable(rotated[left], rotated[right], threshold)
        rows, columns = left[rows], right[columns]
        linked = points[rows] @ points[columns].T >= threshold
        same = left[0] == right[0]
        if same:
            linked &= rows[:, None] != columns[None, :]
        a, b = np.nonzero(linked)
        if not len(a):
            return None
        count = np.zeros(len(ids), np.int64)
        count[rows] += linked @ copies[columns]
        if not same:
            count[columns] += copies[rows] @ linked
        hit = np.flatnonzero(count)
        hit = hit[np.argsort(ids[hit], kind="stable")]
        place = np.empty(len(ids), np.int64)
        place[hit] = np.arange(len(hit))
        root = ids[hit][local_roots(len(hit), place[rows[a]], place[columns[b]])]
        return pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(count[hit]), pa.array(root)], ["id", "n", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_groups(batches, ["one", "other"]):
            one, other = table["one"].to_numpy(), table["other"].to_numpy()
            starts = group_starts([one, other])
            for start, end in zip(starts, [*starts[1:], len(one)], strict=True):
                part = table.slice(start, end - start)
                ids, copies, first = part["id"].to_numpy(), part["copies"].to_numpy(), part["tile"].to_numpy() == one[start]
                points = np.frombuffer(b"".join(part["point"].to_pylist())).reshape(len(ids), -1)
                rotated = points @ axes[points.shape[1]]
                blocks = [[side[i : i + _ROWS] for i in range(0, len(side), _ROWS)] for side in (np.flatnonzero(first), np.flatnonzero(~first))]
                within = one[start] == other[start]
                for left, right in combinations_with_replacement(blocks[0], 2) if within else product(*blocks):
                    found = compare(ids, copies, points, rotated, left, right)
                    if found:
                        yield found

    return run


def corpus_similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate vectors among all embeddings."""
    return similar_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
