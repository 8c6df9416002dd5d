"""Measurements against plain counts, and policies as bit operations."""

import random
import re
from collections import Counter

from ampgrid.llm import rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(covered),
    )


def texts():
    rng = random.Random(3)
    rows = [None, "", " \n\t", "é𝄞 ü", "a b c d e a b c d e", "a a a a a a a", "x\ny\nx\n\n\nx ", "#*$%&|<> ! "]
    return rows + [" ".join(rng.choices("ab\ncdefgh", k=n)) for n in (5, 20, 60, 400, 3000)]


def test_measurements(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, n_words string")
    got = rule_ledger.ledger(docs).collect()
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[f] for f in fields) for r in got} == {i: brute(t) for i, t in enumerate(rows)}
    for r in got:
        failed = r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words
        assert bool(r.failed_rules & rule_ledger.policy_mask(1)) == failed


def test_ablation_counts_what_a_rule_alone_drops(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 2), (5, 4)], "doc_id long, failed_rules long")
    got = {r.rule: (r.failing, r.dropped_by_it_alone) for r in rule_ledger.ablation(rows, 1).collect()}
    assert got == {"few_words": (2, 1), "repeated_words": (2, 1)}
