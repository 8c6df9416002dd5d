"""Secret scans through a trigram inverted index.

Any match of a rule's pattern contains certain strings, so it contains their
trigrams. From each pattern a Boolean query over trigrams is derived; posting
lists say which documents hold which of these trigrams, their intersection
gives a rule's candidates, and only candidates are searched with the pattern.
Rules from which no trigram follows search every document.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_
from re import _constants as op  # the parsed form of a pattern has no public module
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampgrid.llm.common import bound, whole_rows


class Rule(NamedTuple):
    """``value_group`` of a match must have ``min_length`` characters."""

    pattern: str
    value_group: int = 0
    min_length: int = 0


#: Rules in the order in which spans of equal start are listed.
RULES = {
    "assign": Rule(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": Rule(r"AKIA[A-Z0-9]+", 0, 16),
    "hex": Rule(r"[0-9a-f]{32,}"),
    # Up to the end line or, in a key cut short, to the end of its base64 lines.
    "private_key": Rule(
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----|(?:\s*+[A-Za-z0-9+/=]{16,}+)*+)"
    ),
    "code_host": Rule(r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    "chat": Rule(r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    "signed_token": Rule(r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
}
BASE_RULES = ("assign", "access", "hex")
_MOST_STRINGS = 16

Query = list[set[str]]


def required_strings(pattern: str) -> Query:
    """What every match contains: one string of each of the returned sets.

    Strings are in lower case and have at least three characters.
    """
    found: Query = []

    def close(strings: set[str]) -> set[str]:
        if all(len(s) >= 3 for s in strings):
            found.append(strings)
        return {""}

    def finite(items) -> set[str] | None:
        """All strings that a part can match, if they are few."""
        strings = {""}
        for kind, value in items:
            more = options(kind, value)
            if more is None or len(strings) * len(more) > _MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    def options(kind, value) -> set[str] | None:
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and len(value) <= _MOST_STRINGS and all(k is op.LITERAL for k, _ in value):
            return {chr(c).lower() for _, c in value}
        if kind is op.SUBPATTERN:
            return finite(value[3])
        if kind is op.BRANCH:
            parts = [finite(x) for x in value[1]]
            return None if None in parts else set().union(*parts)
        if kind is op.MAX_REPEAT and value[1] == 1:
            once = finite(value[2])
            return once and once | {""}
        return None

    strings = {""}
    for kind, value in _parser.parse(pattern):
        more = options(kind, value)
        if more is None or len(strings) * len(more) > _MOST_STRINGS:
            strings = close(strings)
        if more is not None:
            strings = {a + b for a in strings for b in more}
    close(strings)
    return found


def trigrams(text: str) -> list[str]:
    return sorted({text[i : i + 3] for i in range(len(text) - 2)})


def postings(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The inverted index: a row (``trigram``, ``doc_id``) for every trigram of
    the rules' queries that a document holds, in any case."""
    terms = sorted({t for r in rules.values() for strings in required_strings(r.pattern) for s in strings for t in trigrams(s)})
    held = bound(F.lower("text"), lambda text: F.filter(F.array(*map(F.lit, terms)), lambda t: F.contains(text, t)))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """Documents at which the posting lists of a rule intersect, with ``rules``."""

    def wanted(query: Query) -> Column:
        holds = lambda s: reduce(and_, (F.array_contains("held", t) for t in trigrams(s)))
        return reduce(and_, (reduce(or_, map(holds, sorted(strings))) for strings in query))

    queries = {name: q for name, r in rules.items() if (q := required_strings(r.pattern))}
    hits = F.array_compact(F.array(*(F.when(wanted(q), F.lit(name)) for name, q in queries.items())))
    return (
        index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
        .select("doc_id", hits.alias("rules"))
        .where(F.size("rules") > 0)
    )


_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
_MATCHES = "array<struct<rank:int,kind:string,nth:int,gap:int,length:int,long:boolean>>"
#: Texts are cut in blocks of so many characters before secrets are taken out.
_BLOCK = 1000


def _matches(text: Column, name: str, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping matches of a rule: the length of each, that of the
    text before it since the last one, and whether its value is long enough."""
    gaps = F.split(text, rule.pattern, -1)
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value_group))
    listed = lambda found: bound(F.struct(gaps.alias("gaps"), values.alias("values")), lambda x: F.transform(found, lambda m, i: F.struct(
        F.lit(rank).alias("rank"), F.lit(name).alias("kind"), i.alias("nth"), F.length(F.get(x.gaps, i)).alias("gap"), F.length(m).alias("length"),
        (F.length(F.get(x.values, i)) >= rule.min_length).alias("long"),
    )))
    none = F.array().cast(_MATCHES)
    return bound(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, listed(found).cast(_MATCHES)).otherwise(none))


def _span_rows(docs: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """Each secret as a row (``doc_id``, ``start``, ``rank``, ``end``, ``kind``).

    Positions are running sums of lengths over the rows of a document's matches, so
    the work grows in proportion to these, however many one text has.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranks = {name: i for i, name in enumerate(rules)}
    indexed = {n for n, r in rules.items() if required_strings(r.pattern)}
    whole = [_matches(F.col("text"), n, r, ranks[n]) for n, r in rules.items() if n not in indexed]
    some = [
        F.when(F.array_contains("rules", n), _matches(F.col("text"), n, r, ranks[n])).otherwise(F.array().cast(_MATCHES))
        for n, r in rules.items()
        if n in indexed
    ]
    # A text goes to its candidates by shuffle: the candidates grow with the corpus.
    verified = docs.join(candidates(postings(docs, rules), rules).hint("merge"), "doc_id").select("doc_id", "row", F.explode(F.concat(*some)).alias("m"))
    scanned = docs.select("doc_id", "row", F.explode(F.concat(F.array().cast(_MATCHES), *whole)).alias("m"))
    so_far = Window.partitionBy("doc_id", "row", "rank").orderBy("nth")
    rows = verified.unionByName(scanned).select("doc_id", "row", "m.*").repartition("doc_id")
    return (
        rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
        .where("long")
        .select("doc_id", (F.col("end") - F.col("length")).alias("start"), "rank", "end", "kind")
        .distinct()
    )


def secret_spans(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """Secrets of each document: ``doc_id`` and ``spans``, an array of
    (start, rank, end, kind) in order; only documents that have any.

    Positions are code points, the end exclusive. Null texts hold none. Rows
    that repeat an id must repeat its text and are reported once.
    """
    return _span_rows(docs, rules).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret by ``mask``; overlapping secrets become one.

    All rows and columns stay; ``n_chars``, if there is one, follows the text.
    """
    text = F.col("doc.text")
    rows = whole_rows(docs)
    # What stays before each secret: from the furthest end so far to its start.
    earlier = Window.partitionBy("doc_id").orderBy("start", "end", "rank").rowsBetween(Window.unboundedPreceding, -1)
    spans = _span_rows(rows.select("doc_id", "doc.text"), RULES).withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    kept = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("start") >= F.col("from"), F.struct("from", F.col("start").alias("to"))))).alias("kept"),
        F.max("end").alias("last"),
    )

    def part(blocks: Column, start: Column, end: Column) -> Column:
        """The characters from ``start`` to ``end``, looked up in their blocks only."""
        first = F.floor(start / _BLOCK).cast("int")
        held = F.array_join(F.slice(blocks, first + 1, F.floor(end / _BLOCK).cast("int") - first + 1), "")
        return held.substr(start - first * _BLOCK + 1, end - start)

    masked = bound(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0)), lambda blocks: F.concat(
        F.array_join(F.transform("kept", lambda k: part(blocks, k["from"], k["to"])), mask), F.lit(mask), part(blocks, F.col("last"), F.length(text))
    ))
    found = rows.join(kept, "doc_id", "left").withColumn("masked", F.when(F.col("kept").isNull(), text).otherwise(masked))
    doc = F.col("doc").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("kept").isNull(), F.col("doc.n_chars")).otherwise(F.length("masked"))
        doc = doc.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return found.select(doc.alias("doc")).select("doc.*")


def corpus_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of all documents: counts of the base rules, a digest of their
    spans, and all spans as ``kind:start:end``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_RULES))
    found = docs.select("doc_id").join(secret_spans(docs), "doc_id", "left")
    return found.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS))).select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
