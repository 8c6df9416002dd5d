"""Steps that return documents cope with missing ids and with columns that are
named like their own. All secrets below are made up for the test."""

import pytest
from pyspark.sql import functions as F

from ampgrid.llm import language_id, ngram_join, secret_scan, source_mixing

STEPS = [language_id.identified_documents, ngram_join.keep_first_of_group, secret_scan.mask_secrets, source_mixing.mixed_documents]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NAMES = ["doc", "spans", "masked", "rules", "copies", "language", "component_id", "key", "size", "pattern"]


def documents(spark, rows):
    docs = spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows], SCHEMA)
    return docs.select("*", *(F.concat(F.lit(f"{n} of "), F.coalesce("source", F.lit("none"))).alias(n) for n in NAMES))


@pytest.mark.parametrize("step", STEPS)
def test_other_columns_pass_through(spark, step):
    text = "the quick brown fox jumps over the lazy dog and runs away"
    rows = [(1, text, "en", "a"), (2, None, None, None), (3, "", "en", "a"), (None, text + " from here", "en", "b"), (4, "eine ganz andere Zeile", "de", "b")]
    docs = documents(spark, rows)
    got = step(docs)
    assert got.columns == docs.columns
    got = got.collect()
    assert {1, 4} <= {r.doc_id for r in got}
    assert all(r[n] == f"{n} of {r.source or 'none'}" for r in got for n in NAMES)
    assert step(docs.limit(0)).collect() == []


def test_rows_without_an_id_are_treated_by_their_text(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents(spark, [(None, "password = abcdefgh12", "en", "a"), (None, "plain words", "en", "a"), (7, text, "en", "a"), (None, text, "en", "a")])
    masked = {r.text: r.n_chars for r in secret_scan.mask_secrets(docs).collect()}
    assert masked == {"[SECRET]": 8, "plain words": 11, text: len(text)}
    kept = ngram_join.keep_first_of_group(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "password = abcdefgh12"), (0, "plain words"), (7, text)]
