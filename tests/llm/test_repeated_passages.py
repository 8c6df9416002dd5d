"""Suffix order and removed bytes against plain statements of their rules."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ampgrid.llm import repeated_passages
from ampgrid.llm.suffix_groups import suffix_order


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.binary(max_size=60), st.text("ab", max_size=60).map(str.encode)))
def test_suffix_order(text):
    assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[at : at + length] for _, t in texts for at in range(len(t) - length + 1))
    found = {}
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if seen[text[at : at + length]] > 1:
                gone[at : at + length] = b"\1" * length
        runs = sum(1 for k in range(len(gone)) if gone[k] and (k == 0 or not gone[k - 1]))
        found[i] = (len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone, strict=True) if not g))
    return found


def corpus():
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdefghij é𝄞\n", k=n))
    passages = [noise(n) for n in (40, 55, 90, 300)]
    rows = [None, "", "short", "x" * 49, "y" * 50, "z" * 51, "ab" * 60, noise(2000)]
    rows += [noise(rng.randrange(60)) + rng.choice(passages) + noise(rng.randrange(200)) + rng.choice(passages)[3:] for _ in range(60)]
    rows += [rows[-1], rows[-2], rows[-3][5:-5]]
    return list(enumerate(rows))


@pytest.mark.parametrize("most", [4096, 3])
def test_removed_bytes(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "_MOST_REGIONS", most)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id int, text string, start int").repartition(4)
    got = repeated_passages.remove_repeated_passages(docs, 50).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == brute(rows, 50)


def test_no_documents(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
