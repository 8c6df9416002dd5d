"""Decoding jobs against the plain-Python statement of the document rules."""

import os
from collections import Counter, defaultdict

import duckdb
import pytest

from ampgrid.plans import bronze
from tests import brute_parser as plain
from tests.brute_parser import parse_files
from tests.compare import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    rows = duckdb.sql(f"SELECT path, content FROM read_parquet('{d}/market_files.parquet')").fetchall()
    return d, parse_files(rows)


def test_unpack_documents(spark, tables):
    d, expected = tables
    got = rows_of_spark(bronze.run_unpack_documents(spark, d).select("path", "country", "member_no", "n_bytes", "ok"))
    assert_same_rows(got, expected["docs"])


def test_file_parse_errors(spark, tables):
    d, expected = tables
    got = rows_of_spark(bronze.run_file_parse_errors(spark, d).select("path", "first_bad_member"))
    assert_same_rows(got, sorted(expected["errors"].items()))


def test_market_document_points(spark, tables):
    d, expected = tables
    got = rows_of_spark(bronze.run_market_document_points(spark, d))
    assert_same_rows(got, expected["points"])


def test_parse_prices_to_silver(spark, tables, scratch):
    d, expected = tables
    want = {(p[5], p[10], p[11]) for p in expected["points"] if p[4] == "prices"}
    got = rows_of_spark(bronze.run_parse_prices_to_silver(spark, d, scratch))
    assert_same_rows(got, sorted(want))


def test_parse_generation_to_silver_drops_consumption_and_untyped(spark, tables, scratch):
    d, expected = tables
    got = rows_of_spark(bronze.run_parse_generation_to_silver(spark, d, scratch).select(
        "country", "datetime_utc", "psr_type", "quantity_mw"))
    want = {(p[5], p[10], p[6], p[11]) for p in expected["points"]
            if p[4] == "generation" and not p[7] and p[6] is not None}
    assert_same_rows(got, sorted(want))


def test_coexisting_day_files_by_brute_force(spark, data_root):
    import hashlib
    import io
    import re
    import zipfile

    d = os.path.join(data_root, "sf0.1")
    rows = duckdb.sql(f"SELECT path, content FROM read_parquet('{d}/market_files.parquet')").fetchall()
    pat = re.compile(r"/(prices|generation)/dt=(\d{4}-\d{2}-\d{2})/([A-Z]{2})\.(xml|zip)$")
    by_key = {}
    for path, content in rows:
        m = pat.search(path)
        if m:
            by_key.setdefault(m.groups()[:3], {})[m.group(4)] = bytes(content)
    want = []
    for (feed, day, cc), exts in by_key.items():
        if "xml" in exts and "zip" in exts:
            x, z = exts["xml"], exts["zip"]
            same = x == z
            if not same and z[:2] == b"PK":
                try:
                    zf = zipfile.ZipFile(io.BytesIO(z))
                    infos = zf.infolist()
                    same = len(infos) == 1 and hashlib.sha256(zf.read(infos[0])).digest() == hashlib.sha256(x).digest()
                except Exception:
                    same = False
            want.append((feed, day, cc, len(x), len(z), same))
    got = [(r.feed, r.dt.isoformat(), r.country, r.xml_bytes, r.zip_bytes, r.same_content)
           for r in bronze.run_coexisting_day_files(spark, d).collect()]
    assert_same_rows(got, want)
    assert want, "the table holds coexisting files"


def test_reprocess_days_replaces_only_those_days(spark, sf001, scratch):
    from ampgrid.operators import files as files_op
    from ampgrid.plans.jobs import Lake
    from ampgrid.sources import tables

    f = tables.market_files(spark, sf001)
    lake = Lake(scratch)
    before = bronze.full_refresh(f, lake)
    assert before.count() > 0
    staged_before = spark.read.parquet(lake.path("staging", "prices")).collect()
    days = sorted({r.dt for r in files_op.accepted_files(f).select("dt").distinct().collect()})
    bronze.replace_days_in_silver(f, days[:1], lake)
    staged_after = spark.read.parquet(lake.path("staging", "prices")).collect()
    assert sorted(map(tuple, staged_before)) == sorted(map(tuple, staged_after))
    rows = bronze.reprocess_days(f, days[:1]).collect()
    assert rows and all(r.feed in ("prices", "generation") for r in rows)
    assert bronze.reprocess_days(f, []).count() == 0


def test_full_refresh_rerun_changes_nothing(spark, sf0001, scratch):
    from ampgrid.plans.jobs import Lake
    from ampgrid.sources import tables

    f = tables.market_files(spark, sf0001)
    lake = Lake(scratch)
    first = sorted(map(tuple, bronze.full_refresh(f, lake).collect()))
    tables_before = {name: sorted(map(tuple, spark.read.parquet(lake.path(layer, name)).collect()))
                     for layer, name in [("silver", "prices"), ("silver", "generation"), ("gold", "hourly_market"),
                                         ("marts", "dim_date")]}
    second = sorted(map(tuple, bronze.full_refresh(f, lake).collect()))
    assert first == second
    for (layer_name, rows) in tables_before.items():
        layer = "marts" if layer_name == "dim_date" else ("gold" if layer_name == "hourly_market" else "silver")
        assert sorted(map(tuple, spark.read.parquet(lake.path(layer, layer_name)).collect())) == rows


def test_quarantine_copies_bad_files_with_their_error(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.1")
    status = {r.path: r for r in bronze.run_validate_landed_files(spark, d, scratch).collect()}
    contents = dict(duckdb.sql(f"SELECT path, content FROM read_parquet('{d}/market_files.parquet')").fetchall())
    assert set(status) == set(contents)
    bad = [p for p, r in status.items() if r.status == "quarantined"]
    assert bad
    for p in bad:
        with open(os.path.join(scratch, p), "rb") as fh:
            assert fh.read() == bytes(contents[p])
        with open(os.path.join(scratch, p + ".error.txt"), encoding="utf-8") as fh:
            assert fh.read().strip()
    for p, r in status.items():
        if r.status in ("ignored", "parsed", "empty"):
            assert not os.path.exists(os.path.join(scratch, p))
        if r.status == "ignored":
            assert r.n_documents == 0 and r.n_rows == 0


def test_validate_landed_files_by_brute_force(spark, tables, scratch):
    import re

    d, expected = tables
    rows = duckdb.sql(f"SELECT path, content FROM read_parquet('{d}/market_files.parquet')").fetchall()
    pat = re.compile(r"/(prices|generation)/dt=(\d{4}-\d{2}-\d{2})/([A-Z]{2})\.(xml|zip)$")
    n_docs = {}
    for path, _c, no, _n, _ok in expected["docs"]:
        n_docs[path] = n_docs.get(path, 0) + 1
    n_rows = {}
    for p in expected["points"]:
        feed, psr, consumption = p[4], p[6], p[7]
        if feed == "generation" and (consumption or psr is None):
            continue
        n_rows[p[0]] = n_rows.get(p[0], 0) + 1
    want = []
    for path, content in rows:
        if not pat.search(path):
            want.append((path, "ignored", 0, 0))
        elif len(content) == 0:
            want.append((path, "empty", 0, 0))
        else:
            status = "quarantined" if path in expected["errors"] else "parsed"
            want.append((path, status, n_docs.get(path, 0), n_rows.get(path, 0)))
    got = rows_of_spark(bronze.run_validate_landed_files(spark, d, scratch))
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_points_are_accounted_for(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    counts, silver = defaultdict(Counter), defaultdict(Counter)
    for path, content in duckdb.sql(f"SELECT path, content FROM read_parquet('{d}/market_files.parquet')").fetchall():
        m = plain.ACCEPTED.search(path)
        if not m:
            continue
        feed, _, country, _ = m.groups()
        found, bad = counts[feed, country], False
        for _, _, ok, text in plain.documents(path, bytes(content)):
            try:
                root = plain.ET.fromstring(text) if ok else None
            except plain.ET.ParseError:
                root = None
            if root is None:
                found["unreadable"] += 1
                bad = True
                continue
            try:
                plain.judge(feed, text)
            except ValueError:
                bad = True
            for s in plain.children(root, "TimeSeries"):
                for p in plain.children(s, "Period"):
                    for pt in plain.children(p, "Point"):
                        found["points"] += 1
                        if bad:
                            found["bad_file"] += 1
                        elif not plain.counted(feed, s):
                            found["skipped"] += 1
                        elif plain.text_of(plain.child(p, "resolution")) not in plain.STEPS:
                            found["resolution"] += 1
                        elif plain.child(pt, plain.value_tag(feed)) is None:
                            found["no_value"] += 1
    for p in parse_files(duckdb.sql(f"SELECT path, content FROM read_parquet('{d}/market_files.parquet')").fetchall())["points"]:
        if p[4] == "prices" or (not p[7] and p[6] is not None):
            silver[p[4], p[5]][p[6], p[10], p[11]] += 1
    names = ("unreadable", "points", "bad_file", "skipped", "resolution", "no_value")
    want = [(*k, *(c[n] for n in names), len(silver[k]), silver[k].total() - len(silver[k])) for k, c in counts.items()]
    got = rows_of_spark(bronze.run_landed_point_accounting(spark, d))
    assert_same_rows(got, want)
    assert all(r[3] == sum(r[4:]) for r in want)
