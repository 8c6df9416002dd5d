"""Held-out accuracy, and shrinkage of sites against a plain version."""

import math
import os
import random
from collections import defaultdict
from statistics import mean

import pandas as pd
from pyspark.sql import functions as F

from ampgrid.llm import site_quality


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.xxhash64("doc_id") % 4 == 0
    found = site_quality.site_quality(site_quality.text_quality(docs, labels.where(~held)))
    rows = found.withColumnRenamed("quality", "p").join(labels.where(held), "doc_id")
    right, n = rows.agg(F.avg(((F.col("p") >= 0.5) == (F.col("quality") == 1)).cast("int")), F.count(F.lit(1))).first()
    assert n > 500
    assert right > 0.97


def test_words_tell_texts_of_one_shape_apart(spark):
    # Made-up texts: all words are equally long and each text has twelve.
    rng = random.Random(3)
    words = {1: ["river", "stone", "maple", "cloud", "field"], 0: ["click", "offer", "bonus", "deals", "prize"]}
    shared = ["about", "there", "which", "their", "would"]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=3) + rng.choices(shared, k=9)), None, None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    found = {r.doc_id: r.evidence for r in site_quality.text_quality(docs, labels).collect()}
    assert sum((found[i] > 0.5) == (i % 2 == 1) for i in range(200, 400)) > 190


def test_as_many_rows_out_as_in(spark):
    text = "some plain words of a text that is long enough to pass"
    rows = [(1, text, "h", "p"), (1, text, "h", "p"), (2, "# # #", "h", None), (None, text, None, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (9, 1), (None, 1)], "doc_id long, quality int")
    found = site_quality.site_quality(site_quality.text_quality(docs, labels)).collect()
    assert sorted(map(str, (r.doc_id for r in found))) == ["1", "1", "2", "None", "None"]
    assert all(0 < r.quality < 1 for r in found)


def test_site_priors_equal_a_plain_version(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice(["x", "y", None]), rng.random()) for i in range(300)]
    got = {r.doc_id: r for r in site_quality.site_quality(spark.createDataFrame(rows, "doc_id long, host string, path string, evidence double")).collect()}

    def groups(key):
        found = defaultdict(list)
        for row in rows:
            found[key(row)].append(row[3])
        return found

    def strength(found):
        n, sizes = len(rows), sum(len(v) ** 2 for v in found.values())
        within = sum((x - mean(v)) ** 2 for v in found.values() for x in v) / (n - len(found))
        between = sum(len(v) * (mean(v) - whole) ** 2 for v in found.values())
        spread = (between - (len(found) - 1) * within) / (n - sizes / n)
        return min(1000.0, max(1.0, within / spread)) if spread > 0 else 1000.0

    whole = mean(r[3] for r in rows)
    hosts, paths = groups(lambda r: r[1]), groups(lambda r: r[1:3])
    of_host, of_path = strength(hosts), strength(paths)
    odds = lambda p: math.log(p / (1 - p))
    for i, host, path, own in rows:
        prior = (sum(hosts[host]) + of_host * whole) / (len(hosts[host]) + of_host)
        prior = (sum(paths[host, path]) - own + of_path * prior) / (len(paths[host, path]) - 1 + of_path)
        assert math.isclose(got[i].site_prior, prior, rel_tol=1e-6)
        own = min(max(own, 1e-4), 1 - 1e-4)
        assert math.isclose(odds(got[i].quality), odds(own) + odds(prior) - odds(whole), rel_tol=1e-6, abs_tol=1e-6)


def test_sparse_sites_stay_near_their_prior(spark):
    rows = [(i, "good", "a", 0.9) for i in range(200)] + [(i, "bad", "a", 0.1) for i in range(200, 400)]
    rows += [(i, f"site{i}", None, 0.5) for i in range(400, 440)] + [(500, "good", "new", 0.5), (501, "bad", "new", 0.5), (502, None, None, 0.5)]
    got = {r.doc_id: r for r in site_quality.site_quality(spark.createDataFrame(rows, "doc_id long, host string, path string, evidence double")).collect()}
    assert len(got) == len(rows)
    assert got[0].site_prior > 0.8
    assert got[200].site_prior < 0.2
    assert 0.4 < got[400].site_prior < 0.6
    assert got[501].site_prior < 0.4 < 0.6 < got[500].site_prior
    assert got[500].quality > 0.5 > got[501].quality


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "a b", "h", "p")], "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.evidence for r in site_quality.site_quality(site_quality.text_quality(docs, labels)).collect()} == {0.5}
    assert site_quality.site_quality(site_quality.text_quality(docs.limit(0), labels)).count() == 0


def test_texts_are_hashed_in_small_batches(spark, monkeypatch):
    """What a task holds follows the batch: long texts must not come by the ten thousand."""
    hashed, most = site_quality._terms.func, site_quality._BATCH_ROWS

    @F.pandas_udf("array<int>")
    def checked(texts: pd.Series) -> pd.Series:
        if len(texts) > most:
            raise ValueError(f"{len(texts)} texts at a time")
        return hashed(texts)

    monkeypatch.setattr(site_quality, "_terms", checked)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "concat('some words of text ', id % 7) as text", "'h' as host", "'p' as path")
    labels = spark.range(1500).selectExpr("id as doc_id", "int(id % 2) as quality")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert site_quality.text_quality(docs, labels).count() == 3000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
