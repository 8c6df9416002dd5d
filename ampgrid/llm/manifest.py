"""Merkle manifest of a dataset: one digest that vouches for every row.

Each row is a leaf. The leaves of a group (a language) stand in order, and every
eight consecutive nodes are hashed into a parent until one is left; the groups'
roots are hashed in the same way into the root of the dataset. A row's ``steps``
hold the digests of its siblings on the way up, from which anyone who has the row
can work out the root again.

Siblings come from lag and lead columns: on level ``l`` the nodes lie ``8 ** l``
rows apart, so each sibling has a fixed offset, masked by the node's slot in its
run and by the run's length. A window holds four levels, 4,096 leaves; the tops of
these blocks are the leaves of the next four levels. So no task holds a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampgrid.llm.common import stored
from ampgrid.operators.sequence import ranked

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 8
#: Levels that are worked out within one window.
STOREY = 4
BLOCK = FAN**STOREY


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else byte count, colon and value."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings' digests, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s.left, s.right)), ""), 256)


def _climb(nodes: DataFrame) -> DataFrame:
    """Add ``steps`` and ``top``, the node that stands for the block, to each node.

    Nodes have ``tree``, ``place`` (from 0, gapless), ``size`` (nodes of the
    tree on this level) and ``digest``.
    """
    place, size = F.col("place"), F.col("size")
    rows = nodes.withColumn("block", F.floor(place / BLOCK))
    block = Window.partitionBy("tree", "block").orderBy("place")
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_node0", F.col("digest"))
    for level in range(STOREY):
        apart = FAN**level
        node, number, count = F.col(f"_node{level}"), F.floor(place / apart), F.ceil(size / apart)
        slot = number % FAN
        run = F.least(F.lit(FAN), count - (number - slot))
        left = [F.when(slot >= k, F.lag(node, k * apart).over(block)) for k in range(FAN - 1, 0, -1)]
        right = [F.when(slot + k < run, F.lead(node, k * apart).over(block)) for k in range(1, FAN)]
        rows = rows.withColumn(f"_step{level}", F.when(
            (place % apart == 0) & (count > 1),
            F.struct(F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right")),
        ))
        step = F.col(f"_step{level}")
        parent = F.when(count > 1, F.sha2(F.concat(node, step.right), 256)).otherwise(node)
        rows = rows.withColumn(f"_node{level + 1}", F.when(place % (apart * FAN) == 0, parent))
    above = [F.last(f"_step{level}", ignorenulls=True).over(so_far) for level in range(STOREY)]
    top = F.first(f"_node{STOREY}").over(so_far)
    return rows.select(*nodes.columns, "block", F.array_compact(F.array(*above)).alias("steps"), top.alias("top"))


def _rooted(nodes: DataFrame, largest: int) -> DataFrame:
    """Add ``steps`` up to the root of each node's tree, and ``root``.

    ``largest`` is the size of the largest tree.
    """
    climbed = _climb(nodes)
    if largest <= BLOCK:
        return climbed.withColumnRenamed("top", "root").drop("block")
    tops = climbed.where(F.col("place") % BLOCK == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest")
    )
    upper = _rooted(stored(tops, "manifest-nodes"), -(-largest // BLOCK)).select(
        "tree", F.col("place").alias("block"), F.col("steps").alias("further"), "root"
    )
    return climbed.join(upper, ["tree", "block"]).withColumn("steps", F.concat("steps", "further")).drop("block", "top", "further")


def _trees(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Hash the leaves (``tree``, ``digest``) of each tree, taken in ``order``."""
    placed = ranked(leaves, ["tree"], [F.col(c) for c in order], "place", "size").withColumn("place", F.col("place") - 1)
    largest = placed.agg(F.max("size")).first()[0]
    return _rooted(placed, largest or 0)


def manifest(docs: DataFrame, found: str | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``steps``, ``subroot`` (of the language) and ``root``
    of every document.

    ``found`` may name a struct column with the document as a copy has it (null
    if it's missing there); its digest is then returned as ``found_leaf``.

    Rows stand by id, null first, then by digest, so repeated rows count as often
    as they occur and the root doesn't depend on the order of the input. Rows
    without a language are a group of their own. No rows give no manifest.
    """
    other = row_digest(*(F.col(found)[c] for c in COLUMNS)) if found else F.lit(None).cast("string")
    if found:
        other = F.when(F.col(found).isNotNull(), other)
    leaves = stored(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"),
        row_digest(*map(F.col, COLUMNS)).alias("digest"), other.alias("found_leaf"),
    ), "manifest-leaves")
    rows = _trees(leaves, ["doc_id", "digest"]).withColumnRenamed("root", "subroot")
    groups = rows.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("subroot").alias("digest"))
    groups = _trees(stored(groups, "manifest-groups"), ["group"])
    groups = stored(groups.select(F.col("group").alias("tree"), F.col("steps").alias("further"), "root"), "manifest-roots")
    listed = rows.join(groups, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), F.concat("steps", "further").alias("steps"), "subroot", "root", "found_leaf"
    )
    return listed if found else listed.drop("found_leaf")


def audited(docs: DataFrame, found: str = "found") -> DataFrame:
    """The manifest with a verdict on each document's copy.

    ``folded_root`` is the root worked out from the copy's row and the manifest's
    siblings; ``verified`` says whether it is the dataset's root. A document that
    the copy lacks has no ``folded_root`` and isn't verified.
    """
    rows = manifest(docs, found).withColumn("folded_root", folded(F.col("found_leaf"), F.col("steps")))
    return rows.withColumn("proof_sha256", proof_digest(F.col("steps"))).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )
