"""DuckDB statements stating what the analyses return, over the input tables
registered as views under their own names (see ``market_sql``)."""

from ampgrid.plans.market_sql import (
    GOLD,
    LATEST_GENERATION_CTE,
    LATEST_PRICES_CTE,
    MIX_CTE,
    SILVER_GENERATION_CTE,
    SILVER_PRICES_CTE,
    with_ctes,
)

U = "(datetime_utc AT TIME ZONE 'UTC')"
MONTH = f"CAST(date_trunc('month', {U}) AS DATE)"
DATE = f"CAST({U} AS DATE)"

LATEST_MIX_CTE = LATEST_GENERATION_CTE + """,
latest_mix AS (
  SELECT country, datetime_utc, total_generation_mw, renewable_generation_mw,
    CASE WHEN total_generation_mw > 0
      THEN round(renewable_generation_mw / total_generation_mw * 100, 1) END AS renewable_share_pct
  FROM (
    SELECT country, datetime_utc, sum(quantity_mw) AS total_generation_mw,
      sum(CASE WHEN is_renewable THEN quantity_mw ELSE 0.0 END) AS renewable_generation_mw
    FROM latest_generation GROUP BY country, datetime_utc
  )
)"""

ZONE_HOURLY_CTE = LATEST_PRICES_CTE + """,
zone_hourly AS (
  SELECT country, date_trunc('hour', datetime_utc AT TIME ZONE 'UTC') AS hour_start, avg(price_eur_mwh) AS avg_price
  FROM latest_prices GROUP BY 1, 2
)"""

NEGATIVE_PRICE_SUMMARY_SQL = with_ctes(LATEST_PRICES_CTE, body=f"""
SELECT country, {MONTH} AS month, count(*) AS n_points, count(*) FILTER (WHERE price_eur_mwh < 0) AS n_negative,
  100.0 * count(*) FILTER (WHERE price_eur_mwh < 0) / count(*) AS negative_pct, min(price_eur_mwh) AS min_price
FROM latest_prices GROUP BY 1, 2""")

NEGATIVE_PRICE_RUNS_SQL = with_ctes(LATEST_PRICES_CTE, body="""
SELECT country, min(datetime_utc) AS run_start, max(datetime_utc) AS run_end, count(*) AS n_points,
  min(price_eur_mwh) AS min_price, avg(price_eur_mwh) AS avg_price
FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY datetime_utc)
    - row_number() OVER (PARTITION BY country, price_eur_mwh < 0 ORDER BY datetime_utc) AS grp
  FROM latest_prices
) WHERE price_eur_mwh < 0 GROUP BY country, grp""")

PEAK_OFFPEAK_PRICES_SQL = with_ctes(LATEST_PRICES_CTE, body=f"""
SELECT country, {DATE} AS date, avg(price_eur_mwh) AS base_price,
  avg(price_eur_mwh) FILTER (WHERE peak) AS peak_price,
  avg(price_eur_mwh) FILTER (WHERE NOT peak) AS offpeak_price, count(*) AS n_points
FROM (SELECT *, hour({U}) BETWEEN 7 AND 18 AND isodow({U}) <= 5 AS peak FROM latest_prices)
GROUP BY 1, 2""")

MONTHLY_PRICE_ROLLUP_SQL = with_ctes(LATEST_PRICES_CTE, body=f"""
SELECT CASE grouping(country, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'all' END
    AS level,
  country, year, month, count(*) AS n_points, avg(price_eur_mwh) AS avg_price,
  min(price_eur_mwh) AS min_price, max(price_eur_mwh) AS max_price
FROM (SELECT country, CAST(year({U}) AS INTEGER) AS year, CAST(month({U}) AS INTEGER) AS month, price_eur_mwh
      FROM latest_prices)
GROUP BY ROLLUP (country, year, month)""")

PRICE_DURATION_CURVE_SQL = with_ctes(LATEST_PRICES_CTE, body="""
SELECT country, row_number() OVER w AS rank, datetime_utc, price_eur_mwh,
  100.0 * row_number() OVER w / count(*) OVER (PARTITION BY country) AS pct_of_time
FROM latest_prices
WINDOW w AS (PARTITION BY country ORDER BY price_eur_mwh DESC, datetime_utc ASC)""")

TOP_PRICE_SPIKES_SQL = with_ctes(LATEST_PRICES_CTE, body="""
SELECT country, CAST(rank AS INTEGER) AS rank, datetime_utc, price_eur_mwh FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY price_eur_mwh DESC, datetime_utc) AS rank
  FROM latest_prices
) WHERE rank <= 10""")

TOP_PRICE_RAMPS_SQL = with_ctes(LATEST_PRICES_CTE, body="""
SELECT country, CAST(rank AS INTEGER) AS rank, datetime_utc, prev_datetime_utc, price_eur_mwh, prev_price, delta FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY abs(delta) DESC, datetime_utc) AS rank FROM (
    SELECT country, datetime_utc, price_eur_mwh,
      lag(datetime_utc) OVER w AS prev_datetime_utc, lag(price_eur_mwh) OVER w AS prev_price,
      price_eur_mwh - lag(price_eur_mwh) OVER w AS delta
    FROM latest_prices WINDOW w AS (PARTITION BY country ORDER BY datetime_utc)
  ) WHERE prev_datetime_utc IS NOT NULL
) WHERE rank <= 10""")

PRICE_SPREAD_BY_HOUR_SQL = with_ctes(ZONE_HOURLY_CTE, body="""
SELECT hour_start AT TIME ZONE 'UTC' AS hour_start, count(*) AS n_zones, min(avg_price) AS min_price,
  max(avg_price) AS max_price, max(avg_price) - min(avg_price) AS spread,
  arg_min(country, (avg_price, country)) AS cheapest_zone,
  arg_min(country, (-avg_price, country)) AS dearest_zone
FROM zone_hourly GROUP BY hour_start""")

BEST_CHARGING_WINDOW_SQL = with_ctes(ZONE_HOURLY_CTE, body="""
SELECT country, date, arg_min(hour_start, (mean, hour_start)) AT TIME ZONE 'UTC' AS window_start,
  min(mean) AS avg_price
FROM (
  SELECT country, CAST(hour_start AS DATE) AS date, hour_start,
    avg(avg_price) OVER w AS mean, count(*) OVER w AS n, max(hour_start) OVER w AS last_hour
  FROM zone_hourly
  WINDOW w AS (PARTITION BY country, CAST(hour_start AS DATE) ORDER BY hour_start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
) WHERE n = 4 AND last_hour = hour_start + INTERVAL 3 HOUR
GROUP BY country, date""")

DAILY_ARBITRAGE_SPREAD_SQL = with_ctes(ZONE_HOURLY_CTE, body="""
SELECT country, date, top_avg, bottom_avg, top_avg - bottom_avg AS spread, n_hours FROM (
  SELECT country, CAST(hour_start AS DATE) AS date,
    avg(avg_price) FILTER (WHERE rn_desc <= 4) AS top_avg,
    avg(avg_price) FILTER (WHERE rn_asc <= 4) AS bottom_avg, count(*) AS n_hours
  FROM (
    SELECT *, row_number() OVER (PARTITION BY country, CAST(hour_start AS DATE) ORDER BY avg_price) AS rn_asc,
      row_number() OVER (PARTITION BY country, CAST(hour_start AS DATE) ORDER BY avg_price DESC) AS rn_desc
    FROM zone_hourly
  ) GROUP BY 1, 2
) WHERE n_hours >= 8""")

ROLLING_PRICE_STATS_SQL = with_ctes(LATEST_PRICES_CTE, body=f"""
SELECT country, date, daily_avg, avg(daily_avg) OVER w AS rolling_avg_7d, stddev_samp(daily_avg) OVER w AS rolling_std_7d,
  CAST(count(*) OVER w AS INTEGER) AS n_days
FROM (SELECT country, {DATE} AS date, avg(price_eur_mwh) AS daily_avg FROM latest_prices GROUP BY 1, 2)
WINDOW w AS (PARTITION BY country ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)""")

WEEKDAY_WEEKEND_PRICE_GAP_SQL = with_ctes(LATEST_PRICES_CTE, body=f"""
SELECT country, month, weekday_avg, weekend_avg, weekday_avg - weekend_avg AS gap FROM (
  SELECT country, {MONTH} AS month,
    avg(price_eur_mwh) FILTER (WHERE isodow({U}) <= 5) AS weekday_avg,
    avg(price_eur_mwh) FILTER (WHERE isodow({U}) >= 6) AS weekend_avg
  FROM latest_prices GROUP BY 1, 2
)""")

HOURLY_PRICE_PROFILE_SQL = with_ctes(LATEST_PRICES_CTE, body=f"""
SELECT country, {MONTH} AS month, CAST(hour({U}) AS INTEGER) AS hour_of_day, avg(price_eur_mwh) AS avg_price,
  count(*) AS n_points
FROM latest_prices GROUP BY 1, 2, 3""")

PRICE_ZSCORE_OUTLIERS_SQL = with_ctes(LATEST_PRICES_CTE, body=f"""
SELECT country, datetime_utc, price_eur_mwh, month_mean, month_std, (price_eur_mwh - month_mean) / month_std AS z
FROM (
  SELECT *, avg(price_eur_mwh) OVER w AS month_mean, stddev_pop(price_eur_mwh) OVER w AS month_std
  FROM latest_prices WINDOW w AS (PARTITION BY country, {MONTH})
) WHERE month_std > 0 AND abs(price_eur_mwh - month_mean) / month_std > 4""")

EXACT_PRICE_PERCENTILES_SQL = with_ctes(LATEST_PRICES_CTE, body=f"""
SELECT country, {MONTH} AS month, count(*) AS n_points,
  quantile_cont(price_eur_mwh, 0.25) AS p25, quantile_cont(price_eur_mwh, 0.5) AS p50,
  quantile_cont(price_eur_mwh, 0.75) AS p75
FROM latest_prices GROUP BY 1, 2""")

PRICE_CORRELATION_TO_REFERENCE_SQL = with_ctes(ZONE_HOURLY_CTE, body="""
SELECT country, month, n_hours, CASE WHEN sx > 0 AND sy > 0 THEN cov / (sx * sy) END AS correlation, mean_diff FROM (
  SELECT z.country, CAST(date_trunc('month', z.hour_start) AS DATE) AS month, count(*) AS n_hours,
    covar_pop(z.avg_price, r.avg_price) AS cov, stddev_pop(z.avg_price) AS sx, stddev_pop(r.avg_price) AS sy,
    avg(z.avg_price - r.avg_price) AS mean_diff
  FROM zone_hourly z JOIN zone_hourly r ON r.country = 'DE' AND z.hour_start = r.hour_start
  WHERE z.country <> 'DE' GROUP BY 1, 2
) WHERE n_hours >= 24""")

_GAPS_CTE = """
instants AS (
  SELECT country, datetime_utc,
    min(CASE resolution WHEN 'PT15M' THEN 15 WHEN 'PT30M' THEN 30 WHEN 'PT60M' THEN 60 END) AS step
  FROM price_points WHERE datetime_utc IS NOT NULL GROUP BY 1, 2
),
gaps AS (
  SELECT country, t1, step, t1 + to_minutes(step) AS gap_start, t2 AS gap_end FROM (
    SELECT country, datetime_utc AS t2, lag(datetime_utc) OVER w AS t1, lag(step) OVER w AS step
    FROM instants WINDOW w AS (PARTITION BY country ORDER BY datetime_utc)
  ) WHERE t1 IS NOT NULL AND epoch(t2) - epoch(t1) > step * 60
)"""

PRICE_SERIES_GAPS_SQL = with_ctes(_GAPS_CTE, body="""
SELECT country, gap_start, gap_end, CAST((epoch(gap_end) - epoch(gap_start)) / 60 AS BIGINT) AS missing_minutes
FROM gaps""")

FILL_PRICE_GAPS_SQL = with_ctes(LATEST_PRICES_CTE, _GAPS_CTE, body="""
SELECT g.country, t AS datetime_utc,
  p1.price_eur_mwh + (p2.price_eur_mwh - p1.price_eur_mwh) * (epoch(t) - epoch(g.t1)) / (epoch(g.gap_end) - epoch(g.t1))
    AS price_eur_mwh,
  true AS filled
FROM gaps g
CROSS JOIN LATERAL (SELECT unnest(generate_series(g.gap_start, g.gap_end - INTERVAL 1 MICROSECOND, to_minutes(g.step))) AS t)
LEFT JOIN latest_prices p1 ON p1.country = g.country AND p1.datetime_utc = g.t1
LEFT JOIN latest_prices p2 ON p2.country = g.country AND p2.datetime_utc = g.gap_end""")

HOURLY_AVERAGE_PRICES_SQL = with_ctes(SILVER_PRICES_CTE, body="""
SELECT country, date_trunc('hour', datetime_utc AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
  avg(price_eur_mwh) AS avg_price,
  min(price_eur_mwh) AS min_price, max(price_eur_mwh) AS max_price, count(*) AS n_points
FROM silver_prices WHERE datetime_utc IS NOT NULL GROUP BY 1, 2""")

DAILY_ENERGY_BY_TYPE_SQL = with_ctes(SILVER_GENERATION_CTE, body=f"""
SELECT d.country, d.date, d.psr_type, l.psr_type_name, l.is_renewable, d.energy_mwh, d.n_points FROM (
  SELECT country, {DATE} AS date, psr_type,
    sum(quantity_mw * CASE resolution WHEN 'PT15M' THEN 0.25 WHEN 'PT30M' THEN 0.5 WHEN 'PT60M' THEN 1.0 END)
      AS energy_mwh, count(*) AS n_points
  FROM (SELECT DISTINCT country, datetime_utc, regexp_replace(psr_type, '^\\s+|\\s+$', '', 'g') AS psr_type,
          quantity_mw, resolution FROM generation_points WHERE datetime_utc IS NOT NULL)
  GROUP BY 1, 2, 3
) d JOIN (SELECT DISTINCT psr_type, psr_type_name, is_renewable FROM silver_generation) l USING (psr_type)""")

GENERATION_TYPE_SHARE_MONTHLY_SQL = with_ctes(LATEST_GENERATION_CTE, body=f"""
SELECT country, month, psr_type, is_renewable, type_mw,
  CASE WHEN sum(type_mw) OVER (PARTITION BY country, month) > 0
    THEN 100.0 * type_mw / sum(type_mw) OVER (PARTITION BY country, month) END AS share_pct
FROM (SELECT country, {MONTH} AS month, psr_type, any_value(is_renewable) AS is_renewable, sum(quantity_mw) AS type_mw
      FROM latest_generation GROUP BY 1, 2, 3)""")

_PIVOT_COLS = ",\n  ".join(
    f"avg(quantity_mw) FILTER (WHERE psr_type = 'B{i:02d}') AS b{i:02d}" for i in range(1, 21)
)
GENERATION_MIX_PIVOT_SQL = with_ctes(LATEST_GENERATION_CTE, body=f"""
SELECT country, {DATE} AS date,
  {_PIVOT_COLS},
  avg(quantity_mw) FILTER (WHERE psr_type NOT IN ({", ".join(f"'B{i:02d}'" for i in range(1, 21))})) AS other_mw,
  count(*) AS n_rows
FROM latest_generation GROUP BY 1, 2""")

UNKNOWN_PRODUCTION_CODES_SQL = f"""
SELECT psr_type, count(*) AS n_rows, count(DISTINCT country) AS n_countries,
  min(datetime_utc) AS first_datetime_utc, max(datetime_utc) AS last_datetime_utc, sum(quantity_mw) AS total_mw
FROM (SELECT country, datetime_utc, regexp_replace(psr_type, '^\\s+|\\s+$', '', 'g') AS psr_type, quantity_mw
      FROM generation_points)
WHERE psr_type NOT IN ({", ".join(f"'B{i:02d}'" for i in range(1, 21))})
GROUP BY psr_type"""

DAILY_WEIGHTED_RENEWABLE_SHARE_SQL = with_ctes(SILVER_GENERATION_CTE, MIX_CTE, body=f"""
SELECT country, {DATE} AS date, count(*) AS n_instants, sum(renewable_generation_mw) AS renewable_mw_sum,
  sum(total_generation_mw) AS total_mw_sum, 100.0 * sum(renewable_generation_mw) / sum(total_generation_mw)
    AS weighted_share_pct
FROM generation_mix WHERE datetime_utc IS NOT NULL AND total_generation_mw > 0 GROUP BY 1, 2""")

RENEWABLE_SURPLUS_STREAKS_SQL = with_ctes(LATEST_MIX_CTE, body="""
SELECT country, arg_max(run_start, (n_instants, -epoch_us(run_start))) AS run_start,
  arg_max(run_end, (n_instants, -epoch_us(run_start))) AS run_end, max(n_instants) AS n_instants,
  arg_max(avg_share, (n_instants, -epoch_us(run_start))) AS avg_share
FROM (
  SELECT country, grp, min(datetime_utc) AS run_start, max(datetime_utc) AS run_end, count(*) AS n_instants,
    avg(renewable_share_pct) AS avg_share
  FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY datetime_utc)
      - row_number() OVER (PARTITION BY country, renewable_share_pct >= 50 ORDER BY datetime_utc) AS grp
    FROM latest_mix WHERE renewable_share_pct IS NOT NULL AND datetime_utc IS NOT NULL
  ) WHERE renewable_share_pct >= 50 GROUP BY 1, 2
) GROUP BY country""")

CAPTURE_PRICES_SQL = with_ctes(LATEST_PRICES_CTE, LATEST_GENERATION_CTE, body=f"""
SELECT c.country, c.month, c.psr_type, c.capture_price, b.base_price,
  CASE WHEN b.base_price <> 0 THEN c.capture_price / b.base_price END AS capture_ratio, c.mwh_weight
FROM (
  SELECT g.country, CAST(date_trunc('month', g.datetime_utc AT TIME ZONE 'UTC') AS DATE) AS month, g.psr_type,
    sum(p.price_eur_mwh * g.quantity_mw) / sum(g.quantity_mw) AS capture_price, sum(g.quantity_mw) AS mwh_weight
  FROM latest_generation g JOIN latest_prices p ON p.country = g.country AND p.datetime_utc = g.datetime_utc
  WHERE g.quantity_mw > 0 GROUP BY 1, 2, 3
) c LEFT JOIN (
  SELECT country, {MONTH} AS month, avg(price_eur_mwh) AS base_price FROM latest_prices GROUP BY 1, 2
) b ON b.country = c.country AND b.month = c.month""")

RENEWABLE_SHARE_BANDS_SQL = with_ctes(LATEST_PRICES_CTE, LATEST_MIX_CTE, body="""
SELECT p.country, CAST(least(greatest(floor(m.renewable_share_pct / 10) * 10, 0), 90) AS INTEGER) AS band,
  count(*) AS n, avg(p.price_eur_mwh) AS avg_price, min(p.price_eur_mwh) AS min_price, max(p.price_eur_mwh) AS max_price
FROM latest_prices p JOIN latest_mix m ON p.country = m.country AND p.datetime_utc = m.datetime_utc
WHERE m.renewable_share_pct IS NOT NULL GROUP BY 1, 2""")

PRICE_GENERATION_MATCH_RATE_SQL = with_ctes(*GOLD[:4], body="""
SELECT c.country, coalesce(h.n_price_rows, 0) AS n_price_rows, coalesce(h.n_matched, 0) AS n_matched,
  CASE WHEN h.n_price_rows > 0 THEN 100.0 * h.n_matched / h.n_price_rows END AS match_pct,
  coalesce(m.n_mix_instants, 0) AS n_mix_instants, coalesce(m.n_mix_unmatched, 0) AS n_mix_unmatched
FROM (SELECT country FROM silver_prices UNION SELECT country FROM generation_mix) c
LEFT JOIN (SELECT country, count(*) AS n_price_rows, count(total_generation_mw) AS n_matched FROM hourly_market GROUP BY 1) h
  ON h.country IS NOT DISTINCT FROM c.country
LEFT JOIN (
  SELECT country, count(*) AS n_mix_instants,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_prices p WHERE p.country = g.country AND p.datetime_utc = g.datetime_utc))
      AS n_mix_unmatched
  FROM generation_mix g WHERE datetime_utc IS NOT NULL GROUP BY 1
) m ON m.country IS NOT DISTINCT FROM c.country""")

PRICE_ASOF_GENERATION_SQL = with_ctes(SILVER_PRICES_CTE, SILVER_GENERATION_CTE, MIX_CTE, body="""
SELECT p.country, p.datetime_utc, p.price_eur_mwh,
  arg_max(m.datetime_utc, m.datetime_utc) AS mix_datetime_utc,
  arg_max(m.total_generation_mw, m.datetime_utc) AS total_generation_mw,
  arg_max(m.renewable_generation_mw, m.datetime_utc) AS renewable_generation_mw,
  arg_max(m.renewable_share_pct, m.datetime_utc) AS renewable_share_pct
FROM silver_prices p LEFT JOIN generation_mix m
  ON m.country = p.country AND m.datetime_utc <= p.datetime_utc AND m.datetime_utc >= p.datetime_utc - INTERVAL 60 MINUTE
WHERE p.datetime_utc IS NOT NULL
GROUP BY p.country, p.datetime_utc, p.price_eur_mwh""")

POINT_VALUE_CONFLICTS_SQL = """
SELECT feed, country, datetime_utc, psr_type, count(DISTINCT value) AS n_values, min(value) AS min_value,
  max(value) AS max_value, count(*) AS n_rows
FROM (
  SELECT 'prices' AS feed, country, datetime_utc, CAST(NULL AS VARCHAR) AS psr_type, price_eur_mwh AS value
  FROM price_points WHERE datetime_utc IS NOT NULL
  UNION ALL
  SELECT 'generation', country, datetime_utc, regexp_replace(psr_type, '^\\s+|\\s+$', '', 'g'), quantity_mw
  FROM generation_points WHERE datetime_utc IS NOT NULL
) GROUP BY ALL HAVING count(DISTINCT value) >= 2"""

LOAD_LATENCY_BY_ZONE_SQL = """
SELECT feed, country, count(*) AS n_rows, count(*) FILTER (WHERE latency > 48) AS n_late,
  max(latency) AS max_latency_hours, count(DISTINCT source_file) AS n_files
FROM (
  SELECT 'prices' AS feed, country, (epoch_us(loaded_at) - epoch_us(datetime_utc)) / 3.6e9 AS latency, source_file
  FROM price_points WHERE datetime_utc IS NOT NULL
  UNION ALL
  SELECT 'generation', country, (epoch_us(loaded_at) - epoch_us(datetime_utc)) / 3.6e9, source_file
  FROM generation_points WHERE datetime_utc IS NOT NULL
) GROUP BY 1, 2"""

DATA_FRESHNESS_SQL = f"""
SELECT feed, country, min(datetime_utc) AS first_datetime_utc, max(datetime_utc) AS latest_datetime_utc,
  max(loaded_at) AS latest_loaded_at, count(DISTINCT {DATE}) AS n_utc_days
FROM (
  SELECT 'prices' AS feed, country, datetime_utc, loaded_at FROM price_points
  UNION ALL SELECT 'generation', country, datetime_utc, loaded_at FROM generation_points
) GROUP BY 1, 2"""

PRICE_CONVERGENCE_MONTHLY_SQL = with_ctes(ZONE_HOURLY_CTE, body="""
SELECT month, count(*) AS n_hours, count(*) FILTER (WHERE spread < 0.01) AS n_converged, avg(spread) AS avg_spread,
  100.0 * count(*) FILTER (WHERE spread < 0.01) / count(*) AS converged_pct
FROM (
  SELECT CAST(date_trunc('month', hour_start) AS DATE) AS month, max(avg_price) - min(avg_price) AS spread, count(*) AS n
  FROM zone_hourly GROUP BY hour_start
) WHERE n >= 2 GROUP BY month""")

RENEWABLE_SHARE_AT_NEGATIVE_PRICES_SQL = with_ctes(LATEST_PRICES_CTE, LATEST_MIX_CTE, body=f"""
SELECT country, month, n_negative, n_other, share_negative_pct, share_other_pct,
  share_negative_pct - share_other_pct AS share_gap_pct
FROM (
  SELECT p.country, CAST(date_trunc('month', p.datetime_utc AT TIME ZONE 'UTC') AS DATE) AS month,
    count(*) FILTER (WHERE p.price_eur_mwh < 0) AS n_negative,
    count(*) FILTER (WHERE NOT p.price_eur_mwh < 0) AS n_other,
    avg(m.renewable_share_pct) FILTER (WHERE p.price_eur_mwh < 0) AS share_negative_pct,
    avg(m.renewable_share_pct) FILTER (WHERE NOT p.price_eur_mwh < 0) AS share_other_pct
  FROM latest_prices p LEFT JOIN latest_mix m ON m.country = p.country AND m.datetime_utc = p.datetime_utc
  GROUP BY 1, 2
)""")

PRICE_RESPONSE_BY_TYPE_SQL = with_ctes(LATEST_PRICES_CTE, LATEST_GENERATION_CTE, body="""
SELECT g.country, g.psr_type, count(*) AS n,
  regr_slope(p.price_eur_mwh, g.quantity_mw) AS slope,
  regr_intercept(p.price_eur_mwh, g.quantity_mw) AS intercept,
  CASE WHEN var_pop(g.quantity_mw) = 0 THEN NULL
       WHEN var_pop(p.price_eur_mwh) = 0 THEN 1.0
       ELSE power(corr(p.price_eur_mwh, g.quantity_mw), 2) END AS r2
FROM latest_generation g JOIN latest_prices p ON p.country = g.country AND p.datetime_utc = g.datetime_utc
GROUP BY 1, 2""")


DAY_AHEAD_PRICE_FEATURES_SQL = with_ctes(ZONE_HOURLY_CTE, LATEST_GENERATION_CTE, body="""
SELECT h.country, h.hour_start AT TIME ZONE 'UTC' AS hour_start, h.avg_price AS price, hour(h.hour_start)::INT AS hour_of_day,
  isodow(h.hour_start)::INT AS day_of_week, d.avg_price AS price_1d_ago, w.avg_price AS price_7d_ago,
  p.price AS prev_day_avg_price, g.pct AS prev_day_renewable_pct
FROM zone_hourly h
LEFT JOIN zone_hourly d ON d.country = h.country AND d.hour_start = h.hour_start - INTERVAL 24 HOUR
LEFT JOIN zone_hourly w ON w.country = h.country AND w.hour_start = h.hour_start - INTERVAL 168 HOUR
LEFT JOIN (SELECT country, CAST(hour_start AS DATE) AS date, avg(avg_price) AS price FROM zone_hourly GROUP BY 1, 2) p
  ON p.country = h.country AND p.date = CAST(h.hour_start AS DATE) - 1
LEFT JOIN (
  SELECT country, CAST(datetime_utc AT TIME ZONE 'UTC' AS DATE) AS date,
    CASE WHEN sum(quantity_mw) > 0 THEN 100 * coalesce(sum(quantity_mw) FILTER (WHERE is_renewable), 0) / sum(quantity_mw) END AS pct
  FROM latest_generation GROUP BY 1, 2
) g ON g.country = h.country AND g.date = CAST(h.hour_start AS DATE) - 1""")

UPSERT_CONFLICT_AUDIT_SQL = f"""
WITH deliveries AS (
  SELECT 'prices' AS feed, country, datetime_utc, NULL AS psr_type, loaded_at, max(price_eur_mwh) AS value
  FROM price_points WHERE datetime_utc IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'generation', country, datetime_utc, regexp_replace(psr_type, '^\\s+|\\s+$', '', 'g'), loaded_at, max(quantity_mw)
  FROM generation_points WHERE datetime_utc IS NOT NULL GROUP BY 1, 2, 3, 4, 5
), steps AS (
  SELECT *, value - lag(value) OVER (PARTITION BY feed, country, datetime_utc, psr_type ORDER BY loaded_at) AS step FROM deliveries
)
SELECT feed, country, {DATE} AS date, count(DISTINCT (datetime_utc, psr_type)) AS n_keys,
  count(DISTINCT (datetime_utc, psr_type)) FILTER (WHERE step <> 0) AS n_changed_keys, count(*) FILTER (WHERE step <> 0) AS n_changes,
  avg(abs(step)) FILTER (WHERE step <> 0) AS mean_abs_change, max(abs(step)) FILTER (WHERE step <> 0) AS max_abs_change,
  max(loaded_at) FILTER (WHERE step <> 0) AS last_changed_at
FROM steps GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE step <> 0) > 0"""

COMPLETE_GENERATION_MIX_SQL = """
WITH latest AS (
  SELECT country, datetime_utc, upper(regexp_replace(psr_type, '^\\s+|\\s+$', '', 'g')) AS code, quantity_mw
  FROM generation_points WHERE datetime_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country, datetime_utc, code ORDER BY loaded_at DESC, quantity_mw DESC) = 1
), steps AS (
  SELECT *, lead(datetime_utc) OVER w AS next_time, lead(quantity_mw) OVER w AS next_mw
  FROM latest WINDOW w AS (PARTITION BY country, code ORDER BY datetime_utc)
), instants AS (SELECT DISTINCT country, datetime_utc FROM latest),
holes AS (
  SELECT i.country, i.datetime_utc, s.code, epoch(s.next_time) - epoch(s.datetime_utc) <= 3 * 3600 AS short,
    s.quantity_mw + (s.next_mw - s.quantity_mw) * (epoch(i.datetime_utc) - epoch(s.datetime_utc))
      / (epoch(s.next_time) - epoch(s.datetime_utc)) AS quantity_mw
  FROM steps s JOIN instants i ON i.country = s.country AND i.datetime_utc > s.datetime_utc AND i.datetime_utc < s.next_time
), points AS (
  SELECT country, datetime_utc, code, quantity_mw, 0 AS filled, 0 AS open FROM latest
  UNION ALL
  SELECT country, datetime_utc, code, CASE WHEN short THEN quantity_mw ELSE 0 END, short::INT, (NOT short)::INT FROM holes
), mix AS (
  SELECT country, datetime_utc, sum(quantity_mw) AS total_generation_mw,
    sum(CASE WHEN code IN ('B01','B09','B10','B11','B12','B13','B15','B16','B18','B19') THEN quantity_mw ELSE 0.0 END)
      AS renewable_generation_mw,
    CAST(sum(filled) AS BIGINT) AS n_filled, CAST(sum(open) AS BIGINT) AS n_open
  FROM points GROUP BY country, datetime_utc
)
SELECT country, datetime_utc, total_generation_mw, renewable_generation_mw,
  CASE WHEN total_generation_mw > 0 THEN round(renewable_generation_mw / total_generation_mw * 100, 1) END AS renewable_share_pct,
  n_filled, n_open
FROM mix"""
