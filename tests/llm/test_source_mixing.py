"""Targets, routing and choice of documents."""

import random

import pytest
from pyspark.sql import functions as F

from ampgrid.llm import source_mixing as mixing


def test_targets_stop_at_twice_a_source():
    got = mixing.source_targets({"b": 100, "a": 10, None: 100})
    assert got["a"] == 20
    assert sum(got.values()) == pytest.approx(1.5 * 210)
    assert got[None] == pytest.approx(2 * got["b"]) or got[None] == 200
    assert mixing.source_targets({"a": 0}) == {"a": 0}


def test_overlap_saves_repetition():
    # "a" could take the shared words, but only they can spare "b" a repeat.
    used = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100.0, "b": 110.0})
    assert used == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    used = mixing.route({("a",): 10, ("b",): 10}, {"a": 15.0, "b": 5.0})
    assert used == {("a",): 15, ("b",): 5}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["s1", "s1", "s1", "s2", "é", None]), rng.choice([0, 1, rng.randrange(1000)])) for i in range(600)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    got = mixing.mix_sources(docs.repartition(3), F.col("words")).collect()
    assert len(got) == 600
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.005)
    assert all(r.taken <= 2 * r.size for r in got)
    again = mixing.mix_sources(docs.repartition(7), F.col("words")).collect()
    assert sorted(again) == sorted(got)


def test_documents_are_repeated_as_taken(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1), (2, "a b", "x", 1), (3, None, None, 2)], "doc_id long, text string, source string, size int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) in ([1, 1, 2], [1, 2, 2])


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mixed_documents(empty).count() == 0
