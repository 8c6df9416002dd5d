"""Held-out accuracy, and evidence beyond the text."""

import os

from pyspark.sql import functions as F

from ampgrid.llm import language_id


def test_languages_of_undeclared_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    hidden = F.xxhash64("doc_id") % 3 == 0
    asked = docs.select("doc_id", "text", F.when(~hidden, F.col("lang")).alias("declared"), F.col("source").alias("host"))
    found = language_id.identify_languages(asked).join(docs.select("doc_id", "lang"), "doc_id").where(hidden)
    right, n = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.count(F.lit(1))).first()
    assert n > 200
    assert right > 0.97


def test_origin_decides_where_the_text_does_not(spark):
    english, german = "the weather and this thing with them", "der wetter und dieses ding mit ihnen"
    rows = [(i, english, "en", "a.example.uk") for i in range(60)] + [(i, german, "de", "b.example.de") for i in range(60, 120)]
    rows += [(200, "ok", None, "b.example.de"), (201, "ok", None, "a.example.uk"), (202, "ok", None, "new.example.de"), (203, "", "en", None), (204, None, None, None), (205, "12 %%", "de", "b.example.de")]
    got = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")).collect()}
    assert [got[i].language for i in (0, 60, 200, 201, 202)] == ["en", "de", "de", "en", "de"]
    assert [got[i].accepted for i in (0, 200, 203, 204, 205)] == [True, True, False, False, False]
    assert len(got) == len(rows)


def test_nothing_declared(spark):
    rows = spark.createDataFrame([(1, "a text", None, None)], "doc_id long, text string, declared string, host string")
    assert [tuple(r) for r in language_id.identify_languages(rows).collect()] == [(1, None, 0.0, False)]
    assert language_id.identify_languages(rows.limit(0)).count() == 0


def test_rare_languages_are_told_beside_a_common_one(spark):
    # Made-up languages, each with words of its own.
    words = {f"l{i:02}": f"{chr(97 + i % 26)}{chr(98 + i // 26)}o" for i in range(70)}
    rows = [(i, "the weather and this thing with them", "en", None) for i in range(2000)]
    rows += [(2000 + i, f"{word}ka {word}mi {word}su {word}ka {word}te", name, None) for i, (name, word) in enumerate([*words.items()] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    asked = docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    got = {r.doc_id: r.language for r in language_id.identify_languages(asked, training_rows=20).where("accepted").collect()}
    assert got == {i: name for i, _, name, _ in rows}


def test_plan_has_one_size_for_any_number_of_languages(spark):
    def plan(n):
        rows = [(i, f"the weather {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}o", f"v{i}", "h") for i in range(n)]
        found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, declared string, host string"))
        assert found.count() == n
        return len(found._jdf.queryExecution().analyzed().treeString().splitlines())

    assert plan(5) == plan(600)


def test_pages_give_text_declared_language_and_host(spark):
    # Made-up pages.
    page = '<!DOCTYPE html><HTML class="a" lang="de-AT"><script>if (a < b) { run("</p>") }</script><p title="x">Gr&uuml;&szlig;e<!-- <b>no</b> --> 1 < 2</p><style>p {'
    rows = [(1, "https://me@www.Example.at:80/a?b#c", page), (2, "http://example.co.uk", "<html><p>plain"), (3, None, None), (4, "no address", "")]
    got = language_id.page_evidence(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.doc_id: (" ".join((r.text or "").split()), r.declared, r.host) for r in got} == {
        1: ("Grüße 1 < 2", "de", "www.example.at"), 2: ("plain", None, "example.co.uk"), 3: ("", None, None), 4: ("", None, None)
    }


def test_documents_and_pages_of_the_corpus(spark, sf0001):
    tables = {key: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")) for key, name in (("doc_id", "documents"), ("page_id", "pages"))}
    got = language_id.corpus_languages(spark, sf0001).collect()
    for key, table in tables.items():
        assert sorted(r[key] for r in got if r[key] is not None) == sorted(r[0] for r in table.select(key).collect())
    declared = {r.page_id: r.html.split('lang="')[1][:2] for r in tables["page_id"].collect()}
    right = [r.language == declared[r.page_id] for r in got if r.page_id is not None]
    assert sum(right) > 0.97 * len(right)
