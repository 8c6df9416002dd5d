"""Mix sources to target shares, with as little repetition as possible.

Documents may be listed under several sources. They are aggregated by
membership pattern, the set of sources that list them. A min-cost flow sends
the words of patterns to the targets of sources; a pattern's second use costs
more than its first, so words are repeated only where a target can't be met
otherwise. The flow then becomes whole documents, chosen by a seeded hash.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampgrid.llm.common import stored, whole_rows, words_of

#: Hash buckets of a pattern; only one of them is ranked document by document.
_BUCKETS = 4096
#: Times that one more document is looked for that still fits.
_FILLS = 3


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources in code-point order, null last, take the weights in turn and split
    ``share`` times all words. None gets over ``most`` times its size: what is
    beyond goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        if not over:
            return full | {s: weight[s] * unit for s in open_}
        full |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return full


def route(patterns: dict[tuple, int], targets: dict[str | None, float], most: int = 2) -> dict[tuple, int]:
    """Words to take of each pattern so that targets are met at least cost.

    The n-th use of a pattern's words costs n. Augmenting paths fill all first
    uses before any second one; a path may take words back from one source and
    give them to another, but never lessens what a pattern gives in total.
    """
    sent = {(p, s): 0 for p in patterns for s in p}
    need = {s: round(t) for s, t in targets.items()}
    by_source: dict[str | None, list[tuple]] = {s: [p for p in patterns if s in p] for s in targets}
    used = dict.fromkeys(patterns, 0)
    for uses in range(1, most + 1):
        while True:
            came: dict = {("p", p): None for p in patterns if used[p] < uses * patterns[p]}
            queue, end = deque(came), None
            while queue and end is None:
                kind, node = queue.popleft()
                steps = [("s", s) for s in node] if kind == "p" else [("p", p) for p in by_source[node] if sent[p, node]]
                for step in steps:
                    if step not in came:
                        came[step] = (kind, node)
                        queue.append(step)
                        if step[0] == "s" and need[step[1]] > 0:
                            end = step
                            break
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            first = path[0][1]
            back = [sent[b[1], a[1]] for a, b in zip(path, path[1:], strict=False) if a[0] == "s"]
            flow = min([uses * patterns[first] - used[first], need[end[1]], *back])
            for a, b in zip(path, path[1:], strict=False):
                if a[0] == "p":
                    sent[a[1], b[1]] += flow
                else:
                    sent[b[1], a[1]] -= flow
            used[first] += flow
            need[end[1]] -= flow
    return used


def mix_sources(docs: DataFrame, size: Column, seed: int = 17, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id`` and ``source``; ``size`` is a document's words. A
    document listed under several sources counts for each of them, and repeated
    rows count once. Returns ``doc_id``, ``size``, ``source`` (its first),
    ``source_size``, ``target`` (of that source), ``copies`` (0 to 2) and
    ``taken`` (size times copies). Empty documents are never taken.

    The number of patterns, not of documents, bounds what the driver holds.
    """
    name = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("source"))
    sized = stored(
        docs.select("doc_id", name.alias("member"), size.cast("long").alias("size"))
        .groupBy("doc_id")
        .agg(F.max("size").alias("size"), F.array_sort(F.collect_set("member")).alias("pattern"))
        .withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("bucket", F.pmod("place", F.lit(_BUCKETS))),
        "mix",
    )
    plain = lambda pattern: tuple(None if m.none else m.source for m in pattern)
    totals = {plain(r.pattern): (r.pattern, r.words) for r in sized.groupBy("pattern").agg(F.sum("size").alias("words")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, (_, words) in totals.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + words
    targets = source_targets(sizes, weights, share) if sizes else {}
    used = route({p: words for p, (_, words) in totals.items()}, targets)
    plan = [
        (row, int(used[p] // words) if words else 0, int(used[p] % words) if words else 0, sizes[p[0]], float(targets[p[0]]))
        for p, (row, words) in totals.items()
    ]
    kinds = sized.schema["pattern"].dataType.simpleString()
    plan = sized.sparkSession.createDataFrame(plan, f"pattern {kinds}, whole long, rest long, source_size long, target double")
    chosen = _choose(sized, plan)
    return chosen.select(
        "doc_id", "size", F.when(~F.col("pattern")[0].none, F.col("pattern")[0].source).alias("source"),
        "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"),
    )


def _choose(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Give ``whole`` copies of every document, and one more of some whose sizes
    add up to about ``rest``: in hash order while they fit, then the largest that
    still fit, and at last one beyond if that comes nearer."""
    running = "sum(words) over (partition by pattern order by bucket)"
    buckets = (
        sized.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"))
        .selectExpr("pattern", "bucket", f"{running} as upto", f"{running} - words as before")
    )
    placed = sized.join(buckets, ["pattern", "bucket"]).join(F.broadcast(plan), "pattern")
    split = placed.where("before < rest and upto > rest").selectExpr(
        "*", "before + sum(size) over (partition by pattern, bucket order by place, doc_id) <= rest as more"
    )
    others = placed.where("not (before < rest and upto > rest)").selectExpr("*", "upto <= rest as more")
    rows = stored(split.unionByName(others).drop("before", "upto", "place", "bucket"), "mix")
    spark, schema = rows.sparkSession, rows.schema
    kinds = f"pattern {schema['pattern'].dataType.simpleString()}, gap long, chosen array<{schema['doc_id'].dataType.simpleString()}>"
    gap = F.first("rest") - F.sum(F.when(F.col("more"), F.col("size")).otherwise(0))
    state = {tuple(r.pattern): (r.pattern, r.gap, []) for r in rows.groupBy("pattern").agg(gap.alias("gap")).collect()}
    # One row per pattern: small enough to send to every task.
    gaps = lambda: F.broadcast(spark.createDataFrame(list(state.values()), kinds))
    for last in [False] * _FILLS + [True]:
        left = rows.where("not more and size > 0").join(gaps(), "pattern").where("not array_contains(chosen, doc_id)")
        left = left.where("abs(gap - size) < gap" if last else "size <= gap")
        best = F.min(F.struct(F.abs(F.col("gap") - F.col("size")).alias("off"), "doc_id", "size")).alias("best")
        for r in left.groupBy("pattern").agg(best).collect():
            pattern, gap, chosen = state[tuple(r.pattern)]
            state[tuple(r.pattern)] = pattern, gap - r.best["size"], [*chosen, r.best["doc_id"]]
    more = F.col("more") | F.coalesce(F.array_contains("chosen", F.col("doc_id")), F.lit(False))
    return rows.join(gaps(), "pattern").withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + more.cast("int")).otherwise(0).cast("int"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken."""
    rows = whole_rows(docs)
    copies = mix_sources(rows.select("doc_id", "doc.source", "doc.text"), F.size(words_of(F.col("text")))).where("copies > 0")
    taken = rows.join(copies.select("doc_id", "copies").hint("merge"), "doc_id")
    return taken.select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*")


def corpus_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of all documents by source."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return mix_sources(docs, F.size(words_of(F.col("text")))).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
