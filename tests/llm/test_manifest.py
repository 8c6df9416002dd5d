"""Manifests against a plain recursive version."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ampgrid.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """Root and, for each node, the siblings before and after it on each level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
    root, above = tree([digest(*run) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1 :])), *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        groups.setdefault(row[2], []).append(leaf(row))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = [tree(groups[g]) for g in langs]
    root, above = tree([r for r, _ in built])
    return sorted((x, subroot, root, tuple(s + above[i])) for i, (g, (subroot, steps)) in enumerate(zip(langs, built)) for x, s in zip(groups[g], steps))


def documents(n):
    rng = random.Random(n)
    rows = [(i * 3, "s", rng.choice(["de", "en", "en", "en", "é", None]), i, f"text {i} ß") for i in range(n)]
    return rows + [rows[5], (15, "s", "en", None, None), (None, None, "zz", 0, "")]


@pytest.mark.parametrize("n", [10, 700])
def test_equals_plain_version(spark, monkeypatch, n):
    # Small blocks, so that few rows fill several storeys.
    monkeypatch.setattr(manifest, "STOREY", 1)
    monkeypatch.setattr(manifest, "BLOCK", 8)
    rows = documents(n)
    got = manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.steps))) for r in got) == expected(rows)


def test_whole_blocks(spark):
    rows = [(i, "s", "en" if i % 50 else "de", i, f"text {i}") for i in range(5000)]
    got = manifest.manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.steps))) for r in got) == expected(rows)


def test_copies_are_judged_row_by_row(spark):
    rows = documents(200)
    docs = spark.createDataFrame(rows, SCHEMA)
    same = F.struct(*docs.columns)
    copy = F.when(F.col("doc_id") == 30, F.lit(None)).when(F.col("doc_id") == 33, same.withField("text", F.lit("other"))).otherwise(same)
    got = manifest.audited(docs.withColumn("found", copy)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.verified} == {30, 33}
    for r in got:
        assert r.proof_sha256 == digest(*(s for step in r.steps for s in step))
        assert (r.folded_root is None) == (r.doc_id == 30)


def test_no_documents(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
