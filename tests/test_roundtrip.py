"""Parsing inverts rendering: points rendered into documents (some zipped)
parse back to the same rows, and a zipped file parses like its plain twin."""

import datetime as dt
import io
import zipfile
from collections import defaultdict

from pyspark.sql import functions as F

from ampgrid import schemas
from ampgrid.operators import silver
from ampgrid.plans import bronze
from ampgrid.plans.jobs import Lake
from ampgrid.sources import tables
from tests.compare import assert_same_rows, rows_of_spark

NS = 'xmlns="urn:example:roundtrip"'


def _render(feed, rows):
    """One document per zone and day: one series per (type), one period per point."""
    tag = "price.amount" if feed == "prices" else "quantity"
    series = defaultdict(list)
    for r in rows:
        series[r.get("psr_type")].append(r)
    body = ""
    for psr, pts in series.items():
        head = f"<MktPSRType><psrType>{psr}</psrType></MktPSRType>" if psr is not None else ""
        periods = "".join(
            f"<Period><timeInterval><start>{p['t'].strftime('%Y-%m-%dT%H:%M')}Z</start></timeInterval>"
            f"<resolution>PT60M</resolution><Point><position>1</position><{tag}>{p['v']!r}</{tag}></Point></Period>"
            for p in pts
        )
        body += f"<TimeSeries>{head}{periods}</TimeSeries>"
    return f'<?xml version="1.0" encoding="UTF-8"?><Doc {NS}>{body}</Doc>'.encode()


def _zip(data):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("document.xml", data)
    return buf.getvalue()


def _files(spark, sf_dir, zipped_zones):
    prices = rows_of_spark(silver.latest_prices(tables.price_points(spark, sf_dir)).select(
        "country", "datetime_utc", "price_eur_mwh"))
    gen = rows_of_spark(silver.latest_generation(tables.generation_points(spark, sf_dir)).where(
        F.col("psr_type") != "").select("country", "datetime_utc", "psr_type", "quantity_mw"))
    groups = defaultdict(list)
    for c, t, v in prices:
        groups[("prices", c, t.date())].append({"t": t, "v": v})
    for c, t, psr, v in gen:
        groups[("generation", c, t.date())].append({"t": t, "v": v, "psr_type": psr})
    files = []
    for (feed, c, day), rows in groups.items():
        doc = _render(feed, rows)
        is_zip = c in zipped_zones
        path = f"bronze/entsoe/{feed}/dt={day.isoformat()}/{c}.{'zip' if is_zip else 'xml'}"
        content = _zip(doc) if is_zip else doc
        files.append((path, dt.datetime(2026, 1, 1), len(content), bytearray(content)))
    return spark.createDataFrame(files, schemas.MARKET_FILES), prices, gen


def test_parse_inverts_render(spark, sf0001, tmp_path):
    zones = {r.country for r in tables.price_points(spark, sf0001).select("country").distinct().collect()}
    zipped = set(sorted(zones)[::2])
    files, prices, gen = _files(spark, sf0001, zipped)
    lake = Lake(str(tmp_path))
    assert bronze.documents.file_parse_errors(bronze.documents.judged_files(files)).count() == 0
    got_p = rows_of_spark(bronze.parse_feed_to_silver(files, "prices", lake))
    assert_same_rows(got_p, prices, rel=0, abs_tol=0)
    got_g = rows_of_spark(bronze.parse_feed_to_silver(files, "generation", lake).select(
        "country", "datetime_utc", "psr_type", "quantity_mw"))
    assert_same_rows(got_g, gen, rel=0, abs_tol=0)


def test_zipped_equals_plain(spark, sf0001, tmp_path):
    zones = {r.country for r in tables.price_points(spark, sf0001).select("country").distinct().collect()}
    plain, _p, _g = _files(spark, sf0001, set())
    packed, _p2, _g2 = _files(spark, sf0001, zones)
    a = rows_of_spark(bronze.parse_feed_to_silver(plain, "prices", Lake(str(tmp_path / "a"))))
    b = rows_of_spark(bronze.parse_feed_to_silver(packed, "prices", Lake(str(tmp_path / "b"))))
    assert_same_rows(a, b, rel=0, abs_tol=0)
