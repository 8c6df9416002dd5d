"""The similarity join against a plain all-pairs statement of its rule."""

import random
import re

import pytest

from ampgrid.llm import ngram_join


def brute(rows, width, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if len(words) < width:
            return {tuple(words)} if words else set()
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {(i, len(sets[i]), root(i)) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def corpus():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [None, "", " \t\n", "one", "ONE", "one two", "One two", "É a b c", "é a b c", "a b c d e", "a b c d e"]
    passage = rng.choices(vocabulary, k=40)
    for length in (8, 30, 90, 128, 129, 400, 900):
        for _ in range(6):
            base = rng.choices(vocabulary, k=length)
            rows += [" ".join(edited(rng, base, e)) for e in (0, 0, 1, 2, 5)]
            rows.append(" ".join(base[: length * 19 // 20]))
            rows.append(" ".join(base[: length // 4] + passage))
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, monkeypatch, width, percent):
    rows = corpus()
    # Small limits, so that common tokens and groups cut into chunks occur.
    monkeypatch.setattr(ngram_join, "_COMMON_FROM", 3)
    monkeypatch.setattr(ngram_join, "_CHUNK_ROWS", 4)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, key string, tile int")
    got = {tuple(r) for r in ngram_join.near_copy_groups(docs.repartition(5), width, percent).collect()}
    assert got == brute(rows, width, percent)


def test_keeps_one_of_each_group(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e f"), (3, None), (4, "other")], "doc_id int, text string")
    kept = ngram_join.keep_first_of_group(docs)
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_no_documents(spark):
    assert ngram_join.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_id_with_another_text(spark):
    texts = ["a b c d e f g h", "q r s t u v w x", "q r s t u v w x y", "a b c d e f g h i"]
    docs = spark.createDataFrame(list(zip([1, 1, 2, 3], texts, strict=True)), "doc_id long, text string")
    groups = {tuple(r) for r in ngram_join.near_copy_groups(docs, width=3, percent=80).collect()}
    assert groups == {(1, 6, 1), (2, 7, 1), (3, 7, 1)}
    docs = docs.where("text != 'a b c d e f g h'")
    groups = {tuple(r) for r in ngram_join.near_copy_groups(docs, width=3, percent=80).collect()}
    assert groups == {(1, 6, 1), (2, 7, 1), (3, 7, 3)}
