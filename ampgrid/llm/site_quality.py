"""Document quality from text evidence and from the sites documents come from.

A classifier over a text's words, pairs of neighbouring words and the rule
ledger's measurements gives each document its own odds. Hosts and the paths
below them get posterior means of these odds, each level shrunk towards the one
above: the fewer documents a site has and the more sites vary within, the closer
it stays to its prior. Both are then combined.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ampgrid.llm.common import batches_of, stored
from ampgrid.llm.rule_ledger import ledger

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
_FEATURES = {
    "log_words": "ln(1 + n_words)",
    "symbols": "least(n_symbols / greatest(n_words, 1), 3)",
    "exclamations": "least(n_exclamations / greatest(n_words, 1), 3)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "least(word_chars / greatest(n_words, 1), 30)",
}
#: Places of the hashed words and pairs of words.
_TERMS = 1 << 13
#: Tasks that the classifier is fitted in: its rows are bounded, and so are their features.
_FITTING_TASKS = 8
#: Texts that are hashed at a time. A text's hashes take more room than the text.
_BATCH_ROWS = 500
_EDGE = 1e-4


def _odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - _EDGE)), F.lit(_EDGE))
    return F.log(p / (1 - p))


@F.pandas_udf(ArrayType(IntegerType()))
def _terms(texts: pd.Series) -> pd.Series:
    """Hashes of the different lower-case words and pairs of neighbouring words."""

    def hashes(text: str | None) -> np.ndarray:
        words = (text or "").lower().encode().split()
        single = np.fromiter(map(crc32, words), np.uint32, len(words))
        pairs = single[:-1] * np.uint32(31) + single[1:]
        return np.unique(np.concatenate([single, pairs])).view(np.int32)

    return texts.map(hashes)


def _features(docs: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns of documents, and ``features`` of their texts."""
    row = F.struct(*keep, "text")
    measured = ledger(docs.select(row.alias("row"), "text"), id_col="row")
    rows = measured.select(*(f"doc_id.{c}" for c in keep), _terms("doc_id.text").alias("terms"), *(F.expr(e).cast("double").alias(f"_{f}") for f, e in _FEATURES.items()))
    rows = HashingTF(inputCol="terms", outputCol="places", numFeatures=_TERMS, binary=True).transform(rows)
    rows = Normalizer(inputCol="places", outputCol="words").transform(rows)
    return VectorAssembler(inputCols=[*(f"_{f}" for f in _FEATURES), "words"], outputCol="features").transform(rows).select(*keep, "features")


def text_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``evidence`` to ``doc_id``, ``host`` and ``path``: the probability,
    from its text alone, that a document is good.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; the higher one counts where
    they differ). Without labels of both kinds nothing can be learned and all
    evidence is 0.5. Repeated rows and rows without an id are judged like others.
    """
    docs = docs.select("doc_id", "text", "host", "path")
    labels = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    chosen = labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    known = docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    with batches_of(docs.sparkSession, _BATCH_ROWS):
        known = stored(_features(known, "label"), "quality")
    if known.select("label").distinct().count() < 2:
        return docs.select("doc_id", "host", "path", F.lit(0.5).alias("evidence"))
    model = LogisticRegression(regParam=1e-4, maxIter=50, standardization=False).fit(known.coalesce(_FITTING_TASKS))
    scored = model.transform(_features(docs, "doc_id", "host", "path"))
    with batches_of(docs.sparkSession, _BATCH_ROWS):
        return stored(scored.select("doc_id", "host", "path", vector_to_array("probability")[1].alias("evidence")), "quality")


def _strength(groups: DataFrame, cap: float = 1000.0) -> float:
    """Documents that a prior counts for, by the method of moments.

    ``groups`` has the number ``n``, ``total`` and ``squares`` of the values of
    each group. Large where groups differ no more than chance makes them.
    """
    row = groups.agg(
        F.sum("n"), F.sum("total"), F.sum("squares"), F.sum(F.col("total") ** 2 / F.col("n")), F.sum(F.col("n") ** 2), F.count(F.lit(1))
    ).first()
    n, total, squares, between, sizes, count = (float(v or 0) for v in row)
    if count < 2 or n <= count:
        return cap
    within = (squares - between) / (n - count)
    spread = (between - total**2 / n - (count - 1) * within) / (n - sizes / n)
    return min(cap, max(1.0, within / spread)) if spread > 0 else cap


def site_quality(documents: DataFrame) -> DataFrame:
    """Combine each document's ``evidence`` with its host's and path's.

    ``documents`` has ``doc_id``, ``host``, ``path`` and ``evidence``. Adds
    ``site_prior``, the posterior mean of the document's path without the
    document itself, and ``quality``, the combined probability. Null hosts and
    paths are groups of their own. Repeated rows count as often as they occur.
    """
    values = (F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares"))
    paths = stored(documents.groupBy("host", "path").agg(*values), "sites")
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    whole = hosts.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    host_strength, path_strength = _strength(hosts), _strength(paths)
    shrunk = hosts.select(F.col("host").alias("_host"), ((F.col("total") + host_strength * whole) / (F.col("n") + host_strength)).alias("host_prior"))
    sites = paths.join(shrunk, F.col("host").eqNullSafe(F.col("_host"))).select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), "n", "total", "host_prior"
    )
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    others = (F.col("total") - F.col("evidence") + path_strength * F.col("host_prior")) / (F.col("n") - 1 + path_strength)
    odds = _odds(F.col("evidence")) + _odds(F.col("site_prior")) - _odds(F.lit(whole))
    return documents.join(sites, same).withColumn("site_prior", others).withColumn("quality", 1 / (1 + F.exp(-odds))).select(
        "doc_id", "host", "path", "evidence", "site_prior", "quality"
    )


def corpus_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all documents; a source is a host and each of its languages a
    path below it. ``kept`` is true where a document is more likely good."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    found = site_quality(text_quality(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return found.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"), "evidence", "site_prior")
