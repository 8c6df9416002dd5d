"""The incremental refresh against a plain latest-wins merge of all deliveries."""

import datetime as dt
import os

import duckdb
import pandas as pd
import pytest

from ampgrid.plans import refresh
from ampgrid.plans.market_sql import DAILY_SUMMARY_SQL
from ampgrid.sources.snapshots import Snapshots
from tests.brute_parser import parse_files
from tests.compare import assert_same_rows, rows_of_spark
from tests.test_corrections import GOOD, landed

BLANKS = " \t\n\r\x0b\x0c"


def deliveries(tables, with_payloads):
    """Per feed and key, the latest (loaded_at, value) of the history and of all deliveries, and the touched keys."""
    read = lambda sql: duckdb.sql(sql.replace("@", tables)).fetchall()
    history = {"prices": {}, "generation": {}}
    for country, at, loaded, price in read("SELECT country, datetime_utc::TIMESTAMP, loaded_at::TIMESTAMP, price_eur_mwh FROM '@/price_points.parquet' WHERE datetime_utc IS NOT NULL"):
        key = (country, at)
        history["prices"][key] = max(history["prices"].get(key, (loaded, price)), (loaded, price))
    for country, at, code, loaded, mw in read("SELECT country, datetime_utc::TIMESTAMP, psr_type, loaded_at::TIMESTAMP, quantity_mw FROM '@/generation_points.parquet' WHERE datetime_utc IS NOT NULL"):
        key = (country, at, code.strip(BLANKS))
        history["generation"][key] = max(history["generation"].get(key, (loaded, mw)), (loaded, mw))
    files = read("SELECT path, content, modification_time::TIMESTAMP FROM '@/market_files.parquet'")
    if with_payloads:
        winners = {}
        for feed, country, day, at, no, payload in read("SELECT feed, country, target_day, attempted_at::TIMESTAMP, fetch_id, payload FROM '@/fetch_log.parquet' WHERE status = 'ok' AND payload IS NOT NULL"):
            path = f"bronze/entsoe/{feed}/dt={day}/{country}.{'zip' if payload[:2] == b'PK' else 'xml'}"
            winners[path] = max(winners.get(path, (at, no, payload)), (at, no, payload))
        files += [(path, payload, at) for path, (at, _, payload) in winners.items()]
    merged, touched = {f: dict(h) for f, h in history.items()}, {"prices": set(), "generation": set()}
    for path, content, written in files:
        for p in parse_files([(path, content)])["points"]:
            feed, code = p[4], p[6]
            if feed == "generation" and (p[7] or code is None):
                continue
            key = (p[5], p[10]) + ((code,) if feed == "generation" else ())
            touched[feed].add(key)
            merged[feed][key] = max(merged[feed].get(key, (written, p[11])), (written, p[11]))
    return history, merged, touched


def expected_changes(history, merged, touched):
    found = {}
    month = lambda feed, key: (feed, key[0], key[1].date().replace(day=1))
    for feed, keys in touched.items():
        for key in keys:
            old = history[feed].get(key)
            kind = 0 if old is None else 1 if old[1] != merged[feed][key][1] else 2
            found.setdefault(month(feed, key), [0, 0, 0, 0])[kind] += 1
        for key in merged[feed]:
            if month(feed, key) in found:
                found[month(feed, key)][3] += 1
    return [(*k, *v) for k, v in found.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_reports_what_changed(spark, data_root, folder, tmp_path):
    tables = os.path.join(data_root, folder)
    got = rows_of_spark(refresh.run_merge_landed_files(spark, tables, str(tmp_path)))
    assert_same_rows(got, expected_changes(*deliveries(tables, False)))


def folders(lake, table):
    return dict((part, run) for run, part in lake.folders[table])


def test_one_day_leaves_other_months_alone(spark, sf0001, tmp_path):
    refresh.run_merge_landed_files(spark, sf0001, str(tmp_path))
    before = Snapshots(spark, str(tmp_path))
    files = landed(spark, [GOOD.replace("2025-12-30", "2026-03-01")])
    lake = Snapshots(spark, str(tmp_path))
    changes = refresh.change_report(refresh.merge_files(lake, files))
    assert [tuple(r) for r in changes.collect()] == [("prices", "AA", dt.date(2026, 3, 1), 1, 0, 0, 1)]
    # Not published yet: readers still see the earlier tables.
    assert Snapshots(spark, str(tmp_path)).folders == before.folders
    lake.publish()
    old, new = folders(before, "prices"), folders(Snapshots(spark, str(tmp_path)), "prices")
    assert {part for part in new if new[part] != old.get(part)} == {"country=AA/month=2026-03-01"}
    assert folders(lake, "generation") == folders(before, "generation")
    again = Snapshots(spark, str(tmp_path))
    assert refresh.change_report(refresh.merge_files(again, files)).count() == 0
    assert folders(again, "prices") == new


def test_nightly_refresh_shows_all_or_nothing(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path / "lake")
    _, merged, _ = deliveries(sf0001, True)
    con = duckdb.connect()
    price_points = pd.DataFrame([(*k, v[1]) for k, v in merged["prices"].items()], columns=["country", "datetime_utc", "price_eur_mwh"])
    generation_points = pd.DataFrame([(*k, v[1]) for k, v in merged["generation"].items()], columns=["country", "datetime_utc", "psr_type", "quantity_mw"])
    con.register("price_points", price_points)
    con.register("generation_points", generation_points)
    expected = [tuple(None if v is pd.NaT else v for v in r) for r in con.sql(DAILY_SUMMARY_SQL).fetchall()]

    # Responses for one day first, then a run that fails before the end, then all.
    days = sorted(r[0] for r in duckdb.sql(f"SELECT DISTINCT target_day FROM '{sf0001}/fetch_log.parquet'").fetchall())
    refresh.run_nightly_refresh(spark, sf0001, root, target_days=days[:1])
    first = rows_of_spark(Snapshots(spark, root).read("daily_summary", refresh.GOLD["daily_summary"]))
    with monkeypatch.context() as m:
        m.setattr(refresh.marts, "star_schema_checks", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.run_nightly_refresh(spark, sf0001, root)
    assert_same_rows(rows_of_spark(Snapshots(spark, root).read("daily_summary", refresh.GOLD["daily_summary"])), first)
    assert_same_rows(rows_of_spark(refresh.run_nightly_refresh(spark, sf0001, root)), expected)
    lake = Snapshots(spark, root)
    assert lake.read("fct_daily_summary", refresh.GOLD["fct_daily_summary"]).count() == len(expected)


def test_gold_folders_do_not_grow_with_zones(spark, tmp_path):
    """Gold is stored by month; a month's rows of all zones stay when one zone changes."""
    row = lambda zone, at, price: (zone, dt.datetime.fromisoformat(at + "+00:00"), price, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    merge = lambda lake, rows: refresh.merge_deliveries(lake, "prices", spark.createDataFrame(
        rows, "country string, datetime_utc timestamp, price_eur_mwh double, loaded_at timestamp"))
    lake = Snapshots(spark, str(tmp_path))
    zones = ["AA", "BB", "CC"]
    merge(lake, [row(zone, f"2025-{month}-03T10:00:00", 5.0) for zone in zones for month in ("01", "02")])
    refresh.refresh_gold(lake, lake.changed("prices"))
    for table in refresh.GOLD:
        assert sorted(part for _, part in lake.folders[table]) == ["month=2025-01-01", "month=2025-02-01"], table
    lake.publish()

    lake = Snapshots(spark, str(tmp_path))
    before = {table: folders(lake, table) for table in refresh.GOLD}
    merge(lake, [row("BB", "2025-02-03T11:00:00", 7.0)])
    refresh.refresh_gold(lake, lake.changed("prices"))
    for table in refresh.GOLD:
        assert folders(lake, table)["month=2025-01-01"] == before[table]["month=2025-01-01"], table
    daily = lake.read("daily_summary", refresh.GOLD["daily_summary"]).select("country", "month", "avg_price_eur_mwh").collect()
    assert sorted(tuple(r) for r in daily) == [
        (zone, dt.date(2025, month, 1), 6.0 if (zone, month) == ("BB", 2) else 5.0) for zone in zones for month in (1, 2)]


def test_gold_stored_by_zone_is_stored_anew(spark, tmp_path):
    """A lake whose gold has a folder for each zone and month goes on with one for each month."""
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    lake = Snapshots(spark, str(tmp_path))
    rows = [(zone, dt.datetime(2025, month, 3, tzinfo=dt.timezone.utc), 5.0, at) for zone in ("AA", "BB") for month in (1, 2)]
    refresh.merge_deliveries(lake, "prices", spark.createDataFrame(
        rows, "country string, datetime_utc timestamp, price_eur_mwh double, loaded_at timestamp"))
    refresh.refresh_gold(lake, lake.changed("prices"))
    for table, schema in refresh.GOLD.items():
        lake.write_months(table, lake.read(table, schema), [part for _, part in lake.folders[table]])
    refresh.refresh_gold(lake, ["country=AA/month=2025-02-01"])
    for table, schema in refresh.GOLD.items():
        assert sorted(part for _, part in lake.folders[table]) == ["month=2025-01-01", "month=2025-02-01"], table
        assert lake.read(table, schema).count() == 4
