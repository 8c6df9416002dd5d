"""Holdings and reconciliation of files, storage revenue and rebuilt days against
plain versions."""

import datetime as dt
import itertools
import os
import random
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from ampgrid.operators import prices
from ampgrid.plans import bronze
from ampgrid.streaming import hourly_market
from tests.brute_parser import parse_files
from tests.compare import assert_same_rows, rows_of_spark

NAME = re.compile(r"/(prices|generation)/dt=(\d{4}-\d\d-\d\d)/([A-Z]{2})\.(xml|zip)$")
BLANKS = " \t\n\r\x0b\x0c"


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def points_by_path(files):
    """Distinct points that the parse takes from each file."""
    found = defaultdict(set)
    for p in parse_files(files)["points"]:
        if p[4] == "prices" or (not p[7] and p[6] is not None):
            found[p[0]].add((p[5], p[10], p[6] if p[4] == "generation" else None, p[11]))
    return found


def test_reconcile_loaded_files(spark, tables):
    files = duckdb.sql(f"SELECT path, content FROM '{tables}/market_files.parquet'").fetchall()
    held, loaded = points_by_path(files), defaultdict(set)
    for feed, code, value in [("prices", "NULL", "price_eur_mwh"), ("generation", "psr_type", "quantity_mw")]:
        name = "price_points" if feed == "prices" else "generation_points"
        for path, country, at, psr, v in duckdb.sql(f"SELECT source_file, country, datetime_utc::TIMESTAMP, {code}, {value} FROM '{tables}/{name}.parquet'").fetchall():
            loaded[feed, path].add((country, at, psr and psr.strip(BLANKS), v))
    known = {(NAME.search(path)[1], path) for path, _ in files if NAME.search(path)} | set(loaded)
    expected = []
    for feed, path in known:
        a, b = held.get(path, set()), loaded.get((feed, path), set())
        status = "file_gone" if path not in dict(files) else "equal" if a == b else "not_loaded" if not b else "differs"
        expected.append((feed, path, len(a), len(b), len(a & b), status))
    assert_same_rows(rows_of_spark(bronze.run_reconcile_loaded_files(spark, tables)), expected)


def test_refetch_plan(spark, tables):
    rows = lambda sql: duckdb.sql(sql.replace("@", tables)).fetchall()
    held, seen, file_days = set(), set(), set()
    for feed, name in [("prices", "price_points"), ("generation", "generation_points")]:
        for country, path in rows(f"SELECT DISTINCT country, source_file FROM '@/{name}.parquet'"):
            held.add((feed, country, dt.date.fromisoformat(NAME.search(path)[2])))
    files = rows("SELECT path, content FROM '@/market_files.parquet'")
    winners, attempts = {}, defaultdict(list)
    for feed, country, day, at, no, payload, status in rows("SELECT feed, country, target_day, attempted_at::TIMESTAMP, fetch_id, payload, status FROM '@/fetch_log.parquet'"):
        attempts[feed, country, day].append(at)
        if status == "ok" and payload is not None:
            path = f"bronze/entsoe/{feed}/dt={day}/{country}.{'zip' if payload[:2] == b'PK' else 'xml'}"
            winners[path] = max(winners.get(path, (at, no, payload)), (at, no, payload))
    for path, content in [*files, *((p, w[2]) for p, w in winners.items())]:
        if name := NAME.search(path):
            key = (name[1], name[3], dt.date.fromisoformat(name[2]))
            file_days.add(key)
            if points_by_path([(path, content)]).get(path) and path not in parse_files([(path, content)])["errors"]:
                held.add(key)
    seen = {k for k in held | file_days | set(attempts) if re.fullmatch("[A-Z]{2}", k[1])}
    last, expected = max(k[2] for k in seen), []
    for feed, country in {k[:2] for k in seen}:
        day = min(k[2] for k in seen if k[:2] == (feed, country))
        while day <= last:
            key = (feed, country, day)
            if key not in held:
                reason = "unusable" if key in file_days else "failed" if attempts.get(key) else "missing"
                expected.append((*key, reason, len(attempts.get(key, [])), max(attempts.get(key, [None]))))
            day += dt.timedelta(1)
    assert_same_rows(rows_of_spark(bronze.run_refetch_plan(spark, tables)), expected)


def test_storage_revenue_equals_exhaustive_search(spark):
    rng = random.Random(5)
    months = {("AA", m): [rng.choice([-20.0, 5.0, 17.5, 40.0, 90.0]) for _ in range(8)] for m in (1, 2)} | {("BB", 1): [3.0], ("BB", 2): [9.0, 4.0, 1.0]}
    hours = [(c, dt.datetime(2025, m, 1 + 3 * i, i), p) for (c, m), found in months.items() for i, p in enumerate(found)]
    hours = spark.createDataFrame(random.Random(1).sample(hours, len(hours)), "country string, hour_start timestamp, avg_price double")

    def best(found, capacity):
        plans = (p for p in itertools.product((-1, 0, 1), repeat=len(found)) if sum(p) == 0 and all(0 <= s <= capacity for s in itertools.accumulate(p)))
        return max(-sum(a * b for a, b in zip(plan, found)) for plan in plans)

    for capacity in (1, 2, 4):
        expected = [(c, dt.date(2025, m, 1), len(found), float(best(found, capacity))) for (c, m), found in months.items()]
        assert_same_rows(rows_of_spark(prices.storage_revenue(hours, capacity)), expected)


def test_compute_placement_equals_exhaustive_search(spark):
    rng = random.Random(7)
    months = {m: [{z: rng.choice([-15.0, 4.0, 20.0, 45.5, 80.0]) for z in rng.sample(["AA", "BB", "CC"], rng.randint(1, 3))} for _ in range(7)] for m in (1, 2, 3)}
    rows = [(z, dt.datetime(2025, m, 2 + 3 * i, i), p) for m, found in months.items() for i, hour in enumerate(found) for z, p in hour.items()]
    hours = spark.createDataFrame(rng.sample(rows, len(rows)), "country string, hour_start timestamp, avg_price double")

    def least(found, cost):
        paths = itertools.product(*(sorted(hour) for hour in found))
        return min(sum(hour[z] for hour, z in zip(found, path)) + cost * sum(a != b for a, b in itertools.pairwise(path)) for path in paths)

    for cost in (0, 10, 1000):
        expected = [
            (dt.date(2025, m, 1), 7, least(found, cost), least(found, 0), sum(sum(h.values()) / len(h) for h in found)) for m, found in months.items()
        ]
        assert_same_rows(rows_of_spark(prices.compute_placement(hours, cost)), expected)


def test_rebuilt_days_equal_the_stream(spark, tables, tmp_path):
    every = rows_of_spark(hourly_market.run_streaming_hourly_market(spark, tables, str(tmp_path / "all")))
    got = hourly_market.run_hourly_market_by_day(spark, tables, work=str(tmp_path / "days"))
    assert_same_rows(rows_of_spark(got.drop("date", "rebuilt")), every)
    assert got.where("date != to_date(datetime_utc)").count() == 0


def test_chosen_days_lose_what_is_gone(spark, sf0001, tmp_path):
    work = str(tmp_path)
    before = hourly_market.run_hourly_market_by_day(spark, sf0001, [], work)
    assert before.where("rebuilt").count() == 0
    day = before.select("country", "date").first()
    rows = {tuple(r) for r in before.select("country", "date", "datetime_utc").collect()}
    # A row that no stored point supports, in a day of its own.
    stale = before.limit(1).select("datetime_utc", "price_eur_mwh", "total_generation_mw", "renewable_generation_mw", "renewable_share_pct")
    stale.write.parquet(f"{work}/gold/hourly_market/country=QQ/date=2020-01-01")
    days = spark.createDataFrame([("QQ", dt.date(2020, 1, 1)), tuple(day)], "country string, date date")
    hourly_market.rebuild_days(days, work)
    after = hourly_market.gold_by_day(spark, work)
    assert after.where(F.col("country") == "QQ").count() == 0
    assert {tuple(r) for r in after.select("country", "date", "datetime_utc").collect()} >= rows
