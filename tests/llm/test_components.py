"""Connected components over shapes that take several rounds."""

import random

from ampgrid.llm.common import connected_components


def test_chains_rings_and_stars(spark):
    rng = random.Random(3)
    chain, ring = list(range(100, 160)), list(range(200, 231))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:], strict=False), *zip(ring, ring[1:] + ring[:1], strict=True)]
    links += [(300, i) for i in range(301, 310)] + [(7, 7), (5, 6), (6, 5), (5, 6)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {(i, 100) for i in chain} | {(i, 200) for i in ring} | {(i, 300) for i in range(300, 310)} | {(5, 5), (6, 5)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
