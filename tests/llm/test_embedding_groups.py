"""Vector links against all cosines."""

import numpy as np

from ampgrid.llm import embedding_groups


def test_links_equal_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "_TILE_BYTES", 50 * 40 * 8)
    monkeypatch.setattr(embedding_groups, "_ROWS", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 40)) * np.linspace(3, 0.2, 40)
    points = [c + rng.normal(size=40) * s for c in centres for s in (0, 0, 0.1, 0.2, 0.3, 0.3, 0.4, 0.6) for _ in range(3)]
    odd = [None, [], [0.0] * 40, [1.0] * 39, [1.0] * 39 + [None], [1.0] * 39 + [float("nan")], [float("inf")] + [1.0] * 39]
    rows = [(i, v if v is None else list(v), 0) for i, v in enumerate([*odd, *map(np.ndarray.tolist, points)])]
    got = {r.vec_id: r for r in embedding_groups.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int").repartition(4)).collect()}
    assert len(got) == len(rows)
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(points))
    for _ in range(len(points)):
        root = np.where(linked, root[None, :], len(points)).min(axis=1)
    for i in range(len(odd)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    for i in range(len(points)):
        r = got[i + len(odd)]
        assert (r.n_links, r.component_id) == (linked[i].sum() - 1, root[i] + len(odd))
        assert r.kept == (r.component_id == r.vec_id)


def test_each_length_is_compared_within_itself(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "_TILE_BYTES", 100)
    rng = np.random.default_rng(5)
    rows, expected = [(0, [1.0] * 50 + [None])], {0: (0, 0)}
    # Eight vectors of each length, every one of them three times.
    for length in (1, 2, 3, 40):
        points = np.repeat(rng.normal(size=(8, length)), 3, axis=0)
        unit = points / np.linalg.norm(points, axis=1, keepdims=True)
        linked = unit @ unit.T >= 0.95
        root = np.arange(24)
        for _ in range(24):
            root = np.where(linked, root[None, :], 24).min(axis=1)
        first = len(rows)
        rows += [(first + i, p.tolist()) for i, p in enumerate(points)]
        expected |= {first + i: (linked[i].sum() - 1, first + root[i]) for i in range(24)}
    got = embedding_groups.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.01]), (None, [1.0, 0.0]), (None, None), (3, None), (3, None)]
    got = embedding_groups.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    expected = [(1, 2, 1, True)] * 2 + [(2, 2, 1, False), (3, 0, 3, True), (3, 0, 3, True), (None, 0, None, True), (None, 0, None, True)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_pairs_at_the_threshold(spark):
    # The cosine of both is 0.6 exactly as the vectors are given.
    rows = [(1, [1.0, 0.0, 0.0]), (2, [3.0, 4.0, 0.0])]
    got = embedding_groups.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 3.0 / 5.0).collect()
    assert {r.n_links for r in got} == {1}


def test_no_vectors(spark):
    assert embedding_groups.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
