"""Quality rules kept as a ledger: measurements and a bitmask of failed rules.

Every rule is evaluated once for each document. Policies are sets of rules
with a version; keeping or dropping a document under a policy, and finding
what each rule contributes to it, are bit operations on the stored mask.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampgrid.llm.common import bound, words_of

#: Failure condition of each rule over the measurements. A rule's place is its
#: bit in stored ledgers: add new rules at the end and never reuse a place.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "exclamations": "100 * n_exclamations > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "long_words": "word_chars > 40 * n_words",
}
#: Rules of each policy version.
POLICIES = {1: ("few_words", "repeated_words"), 2: tuple(RULES)}
SYMBOLS = "#*$%&|<>"
_WINDOW = 5


def policy_mask(version: int) -> int:
    places = {name: 1 << i for i, name in enumerate(RULES)}
    return reduce(or_, (places[name] for name in POLICIES[version]))


def _count(text: Column, characters: str) -> Column:
    """Occurrences of any of some ASCII characters."""
    rest = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)
    return F.octet_length(text) - F.octet_length(rest)


def _repeated_words(words: Column) -> Column:
    """Words within windows of five that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(
            s, lambda x, k: F.get(s, k - 1).h.eqNullSafe(x.h) | F.get(s, k + 1).h.eqNullSafe(x.h)
        )
        places = bound(ordered, lambda s: F.array_sort(F.transform(twice(s), lambda x: x.i)))
        return bound(places, lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.lit(_WINDOW), F.get(p, k + 1) - i)), F.lit(0), lambda a, n: a + n
        ))

    windows = lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (_WINDOW - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*(F.get(h, i + k) for k in range(_WINDOW))),
    )
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bound(bound(hashes, windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: measurements and ``failed_rules``, a bitmask.

    Null and empty texts measure zero everywhere and fail ``few_words``.
    Repeated rows are measured alike; columns other than the two are dropped.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measures = bound(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    lined = bound(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    measured = docs.select(
        F.col(id_col).alias("doc_id"),
        measures.alias("words"),
        lined.alias("lines"),
        _count(text, SYMBOLS).cast("long").alias("n_symbols"),
        _count(text, "!").cast("long").alias("n_exclamations"),
    ).select("doc_id", "words.*", "lines.*", "n_symbols", "n_exclamations")
    failed = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), failed).cast("long"))


def kept(version: int) -> Column:
    """Whether a ledger row passes all rules of a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(rows: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: documents failing it, and documents that only
    it drops, which the policy would keep without the rule."""
    counts = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))).alias("mask")).count()
    places = [F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if r in POLICIES[version]]
    hit = F.col("mask").bitwiseAND(F.col("r.bit")) != 0
    return (
        counts.select("mask", "count", F.explode(F.array(*places)).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("failing"),
            F.coalesce(F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("dropped_by_it_alone"),
        )
    )


def corpus_rule_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """The ledger of all documents, with the verdicts of both policies."""
    return ledger(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~kept(1)).alias("base_failed"), kept(2).alias("kept"), "n_lines", "n_exclamations", "failed_rules",
    )
