"""DuckDB statements stating what the market jobs return, over the input
tables registered as views under their own names. The tests compare each job
with its statement.

Times are converted to naive UTC before dates and hours are taken, and
rounded means use whole hundredths (tenths for shares) so that ties round
half away from zero exactly.
"""

# Building blocks, joined into full statements below.
UTC = "(datetime_utc AT TIME ZONE 'UTC')"

SILVER_PRICES_CTE = """
silver_prices AS (
  SELECT DISTINCT country, datetime_utc, price_eur_mwh FROM price_points
)"""

SILVER_GENERATION_CTE = """
generation_coded AS (
  SELECT country, datetime_utc, regexp_replace(psr_type, '^\\s+|\\s+$', '', 'g') AS psr_type, quantity_mw
  FROM generation_points
),
silver_generation AS (
  SELECT DISTINCT country, datetime_utc, psr_type,
    CASE psr_type
      WHEN 'B01' THEN 'Biomass' WHEN 'B02' THEN 'Fossil Brown coal/Lignite'
      WHEN 'B03' THEN 'Fossil Coal-derived gas' WHEN 'B04' THEN 'Fossil Gas'
      WHEN 'B05' THEN 'Fossil Hard coal' WHEN 'B06' THEN 'Fossil Oil'
      WHEN 'B07' THEN 'Fossil Oil shale' WHEN 'B08' THEN 'Fossil Peat'
      WHEN 'B09' THEN 'Geothermal' WHEN 'B10' THEN 'Hydro Pumped Storage'
      WHEN 'B11' THEN 'Hydro Run-of-river and poundage' WHEN 'B12' THEN 'Hydro Water Reservoir'
      WHEN 'B13' THEN 'Marine' WHEN 'B14' THEN 'Nuclear' WHEN 'B15' THEN 'Other renewable'
      WHEN 'B16' THEN 'Solar' WHEN 'B17' THEN 'Waste' WHEN 'B18' THEN 'Wind Offshore'
      WHEN 'B19' THEN 'Wind Onshore' WHEN 'B20' THEN 'Other'
      ELSE 'Unknown (' || psr_type || ')' END AS psr_type_name,
    psr_type IN ('B01','B09','B10','B11','B12','B13','B15','B16','B18','B19') AS is_renewable,
    quantity_mw
  FROM generation_coded
)"""

MIX_CTE = """
generation_mix AS (
  SELECT country, datetime_utc, total_generation_mw, renewable_generation_mw,
    CASE WHEN total_generation_mw > 0
      THEN round(renewable_generation_mw / total_generation_mw * 100, 1) END AS renewable_share_pct
  FROM (
    SELECT country, datetime_utc, sum(quantity_mw) AS total_generation_mw,
      sum(CASE WHEN is_renewable THEN quantity_mw ELSE 0.0 END) AS renewable_generation_mw
    FROM silver_generation GROUP BY country, datetime_utc
  )
)"""

HOURLY_CTE = """
hourly_market AS (
  SELECT p.country, p.datetime_utc, p.price_eur_mwh,
    m.total_generation_mw, m.renewable_generation_mw, m.renewable_share_pct
  FROM silver_prices p LEFT JOIN generation_mix m
    ON p.country = m.country AND p.datetime_utc = m.datetime_utc
)"""


def _half_up_mean(expr: str, scale_factor: int) -> str:
    """Mean of values with few decimals, rounded half away from zero."""
    i = f"CAST(round({expr} * {scale_factor}) AS BIGINT)"
    return (
        f"CAST(sign(sum({i})) * ((2 * abs(sum({i})) + count({i})) // nullif(2 * count({i}), 0)) AS DOUBLE)"
        f" / {scale_factor}"
    )


DAILY_CTE = f"""
daily_summary AS (
  SELECT country, CAST({UTC} AS DATE) AS date,
    {_half_up_mean('price_eur_mwh', 100)} AS avg_price_eur_mwh,
    round(min(price_eur_mwh), 2) AS min_price_eur_mwh,
    round(max(price_eur_mwh), 2) AS max_price_eur_mwh,
    round(stddev_samp(price_eur_mwh), 2) AS price_volatility,
    {_half_up_mean('renewable_share_pct', 10)} AS avg_renewable_share_pct
  FROM hourly_market GROUP BY 1, 2
)"""

MARTS_CTE = f"""
stg_hourly_market AS (
  SELECT country, datetime_utc, CAST({UTC} AS DATE) AS date_day, price_eur_mwh,
    total_generation_mw, renewable_generation_mw, renewable_share_pct
  FROM hourly_market
),
stg_daily_summary AS (
  SELECT country, date AS date_day, avg_price_eur_mwh, min_price_eur_mwh, max_price_eur_mwh,
    price_volatility, avg_renewable_share_pct
  FROM daily_summary
),
dim_country AS (
  SELECT country, CASE country WHEN 'NL' THEN 'Netherlands' WHEN 'BE' THEN 'Belgium'
    WHEN 'CH' THEN 'Switzerland' ELSE country END AS country_name
  FROM (SELECT DISTINCT country FROM stg_hourly_market)
),
dim_date AS (
  SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
    monthname(date_day) AS month_name, CAST(day(date_day) AS INTEGER) AS day_of_month,
    strftime(date_day, '%a') AS day_name, dayofweek(date_day) IN (0, 6) AS is_weekend
  FROM (SELECT date_day FROM stg_hourly_market UNION SELECT date_day FROM stg_daily_summary)
),
fct_hourly_market AS (
  SELECT country, date_day, datetime_utc, CAST(hour({UTC}) AS INTEGER) AS hour_of_day, price_eur_mwh,
    total_generation_mw, renewable_generation_mw, renewable_share_pct
  FROM stg_hourly_market
),
fct_daily_summary AS (
  SELECT * FROM stg_daily_summary
)"""

LATEST_PRICES_CTE = """
latest_prices AS (
  SELECT country, datetime_utc, arg_max(price_eur_mwh, (loaded_at, price_eur_mwh)) AS price_eur_mwh,
    max(loaded_at) AS loaded_at
  FROM price_points WHERE datetime_utc IS NOT NULL GROUP BY 1, 2
)"""

LATEST_GENERATION_CTE = (
    SILVER_GENERATION_CTE.replace("silver_generation AS", "generation_labels AS")
    + """,
latest_generation AS (
  SELECT g.country, g.datetime_utc, g.psr_type, l.psr_type_name, l.is_renewable, g.quantity_mw, g.loaded_at
  FROM (
    SELECT country, datetime_utc, regexp_replace(psr_type, '^\\s+|\\s+$', '', 'g') AS psr_type,
      arg_max(quantity_mw, (loaded_at, quantity_mw)) AS quantity_mw, max(loaded_at) AS loaded_at
    FROM generation_points WHERE datetime_utc IS NOT NULL GROUP BY 1, 2, 3
  ) g
  JOIN (SELECT DISTINCT psr_type, psr_type_name, is_renewable FROM generation_labels) l USING (psr_type)
)"""
)


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


GOLD = (SILVER_PRICES_CTE, SILVER_GENERATION_CTE, MIX_CTE, HOURLY_CTE, DAILY_CTE)

SILVER_PRICES_SQL = with_ctes(SILVER_PRICES_CTE, body="SELECT * FROM silver_prices")
SILVER_GENERATION_SQL = with_ctes(SILVER_GENERATION_CTE, body="SELECT * FROM silver_generation")
GENERATION_MIX_SQL = with_ctes(SILVER_GENERATION_CTE, MIX_CTE, body="SELECT * FROM generation_mix")
HOURLY_MARKET_SQL = with_ctes(*GOLD[:4], body="SELECT * FROM hourly_market")
DAILY_SUMMARY_SQL = with_ctes(*GOLD, body="SELECT * FROM daily_summary")
UPSERT_LATEST_PRICES_SQL = with_ctes(LATEST_PRICES_CTE, body="SELECT * FROM latest_prices")
UPSERT_LATEST_GENERATION_SQL = with_ctes(LATEST_GENERATION_CTE, body="SELECT * FROM latest_generation")

LAYER_ROW_COUNTS_SQL = with_ctes(*GOLD, body="""
SELECT 'prices_parsed' AS table_name, count(*) AS n_rows FROM price_points
UNION ALL SELECT 'generation_parsed', count(*) FROM generation_points
UNION ALL SELECT 'prices', count(*) FROM silver_prices
UNION ALL SELECT 'generation', count(*) FROM silver_generation
UNION ALL SELECT 'hourly_market', count(*) FROM hourly_market
UNION ALL SELECT 'daily_summary', count(*) FROM daily_summary""")

SILVER_QUALITY_PROFILE_SQL = """
WITH gen AS (
  SELECT country, datetime_utc, regexp_replace(psr_type, '^\\s+|\\s+$', '', 'g') AS psr_type, quantity_mw
  FROM generation_points
)
SELECT 'prices' AS table_name, count(*) AS n_rows, count(*) - count(datetime_utc) AS n_null_datetimes,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT country, datetime_utc, price_eur_mwh FROM price_points))
    AS n_exact_duplicates
FROM price_points
UNION ALL
SELECT 'generation', count(*), count(*) - count(datetime_utc),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gen))
FROM gen"""

PRODUCTION_TYPE_LABELS_SQL = """
WITH raw AS (SELECT psr_type AS raw_code, count(*) AS n_rows FROM generation_points GROUP BY 1),
coded AS (SELECT raw_code, regexp_replace(raw_code, '^\\s+|\\s+$', '', 'g') AS psr_type, n_rows FROM raw)
SELECT raw_code, psr_type,
  CASE psr_type
    WHEN 'B01' THEN 'Biomass' WHEN 'B02' THEN 'Fossil Brown coal/Lignite'
    WHEN 'B03' THEN 'Fossil Coal-derived gas' WHEN 'B04' THEN 'Fossil Gas'
    WHEN 'B05' THEN 'Fossil Hard coal' WHEN 'B06' THEN 'Fossil Oil'
    WHEN 'B07' THEN 'Fossil Oil shale' WHEN 'B08' THEN 'Fossil Peat'
    WHEN 'B09' THEN 'Geothermal' WHEN 'B10' THEN 'Hydro Pumped Storage'
    WHEN 'B11' THEN 'Hydro Run-of-river and poundage' WHEN 'B12' THEN 'Hydro Water Reservoir'
    WHEN 'B13' THEN 'Marine' WHEN 'B14' THEN 'Nuclear' WHEN 'B15' THEN 'Other renewable'
    WHEN 'B16' THEN 'Solar' WHEN 'B17' THEN 'Waste' WHEN 'B18' THEN 'Wind Offshore'
    WHEN 'B19' THEN 'Wind Onshore' WHEN 'B20' THEN 'Other'
    ELSE 'Unknown (' || psr_type || ')' END AS psr_type_name,
  psr_type IN ('B01','B09','B10','B11','B12','B13','B15','B16','B18','B19') AS is_renewable,
  n_rows
FROM coded"""

MARTS = GOLD + (MARTS_CTE,)
DIM_COUNTRY_SQL = with_ctes(*MARTS, body="SELECT * FROM dim_country")
DIM_DATE_SQL = with_ctes(*MARTS, body="SELECT * FROM dim_date")
FCT_HOURLY_MARKET_SQL = with_ctes(*MARTS, body="SELECT * FROM fct_hourly_market")
FCT_DAILY_SUMMARY_SQL = with_ctes(*MARTS, body="SELECT * FROM fct_daily_summary")

COUNTRY_OPTIONS_SQL = with_ctes(*MARTS, body="""
SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS position, country, country_name,
  country || ' — ' || country_name AS label
FROM dim_country""")

STAR_SCHEMA_CHECKS_SQL = with_ctes(*MARTS, body="""
SELECT model, "column", test, n_failures, n_failures = 0 AS passed FROM (
  SELECT 'dim_country' AS model, 'country' AS "column", 'not_null' AS test, count(*) - count(country) AS n_failures FROM dim_country
  UNION ALL SELECT 'dim_date', 'date_day', 'not_null', count(*) - count(date_day) FROM dim_date
  UNION ALL SELECT 'fct_hourly_market', 'country', 'not_null', count(*) - count(country) FROM fct_hourly_market
  UNION ALL SELECT 'fct_hourly_market', 'date_day', 'not_null', count(*) - count(date_day) FROM fct_hourly_market
  UNION ALL SELECT 'fct_hourly_market', 'price_eur_mwh', 'not_null', count(*) - count(price_eur_mwh) FROM fct_hourly_market
  UNION ALL SELECT 'fct_daily_summary', 'country', 'not_null', count(*) - count(country) FROM fct_daily_summary
  UNION ALL SELECT 'fct_daily_summary', 'date_day', 'not_null', count(*) - count(date_day) FROM fct_daily_summary
  UNION ALL SELECT 'dim_country', 'country', 'unique',
    (SELECT count(*) FROM (SELECT country FROM dim_country WHERE country IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_date', 'date_day', 'unique',
    (SELECT count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_hourly_market', 'country', 'relationships',
    (SELECT count(*) FROM fct_hourly_market f WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM dim_country WHERE country IS NOT NULL))
  UNION ALL SELECT 'fct_hourly_market', 'date_day', 'relationships',
    (SELECT count(*) FROM fct_hourly_market f WHERE date_day IS NOT NULL AND date_day NOT IN (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL))
  UNION ALL SELECT 'fct_daily_summary', 'country', 'relationships',
    (SELECT count(*) FROM fct_daily_summary f WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM dim_country WHERE country IS NOT NULL))
  UNION ALL SELECT 'fct_daily_summary', 'date_day', 'relationships',
    (SELECT count(*) FROM fct_daily_summary f WHERE date_day IS NOT NULL AND date_day NOT IN (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL))
)""")

MART_NULL_VIOLATIONS_SQL = with_ctes(*MARTS, body="""
SELECT 'dim_country' AS model, 'country' AS "column", country, CAST(NULL AS DATE) AS date_day,
  CAST(NULL AS TIMESTAMPTZ) AS datetime_utc FROM dim_country WHERE country IS NULL
UNION ALL SELECT 'dim_date', 'date_day', NULL, date_day, NULL FROM dim_date WHERE date_day IS NULL
UNION ALL SELECT 'fct_hourly_market', 'country', country, date_day, datetime_utc FROM fct_hourly_market WHERE country IS NULL
UNION ALL SELECT 'fct_hourly_market', 'date_day', country, date_day, datetime_utc FROM fct_hourly_market WHERE date_day IS NULL
UNION ALL SELECT 'fct_hourly_market', 'price_eur_mwh', country, date_day, datetime_utc FROM fct_hourly_market WHERE price_eur_mwh IS NULL
UNION ALL SELECT 'fct_daily_summary', 'country', country, date_day, NULL FROM fct_daily_summary WHERE country IS NULL
UNION ALL SELECT 'fct_daily_summary', 'date_day', country, date_day, NULL FROM fct_daily_summary WHERE date_day IS NULL""")

MART_DUPLICATE_KEYS_SQL = with_ctes(*MARTS, body="""
SELECT 'dim_country' AS model, 'country' AS "column", country AS value, count(*) AS n_records
FROM dim_country WHERE country IS NOT NULL GROUP BY country HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', 'date_day', strftime(date_day, '%Y-%m-%d'), count(*)
FROM dim_date WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1""")

MART_ORPHAN_KEYS_SQL = with_ctes(*MARTS, body="""
SELECT 'fct_hourly_market' AS model, 'country' AS "column", country AS value, count(*) AS n_rows
FROM fct_hourly_market WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM dim_country WHERE country IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'fct_hourly_market', 'date_day', strftime(date_day, '%Y-%m-%d'), count(*)
FROM fct_hourly_market WHERE date_day IS NOT NULL AND date_day NOT IN (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'fct_daily_summary', 'country', country, count(*)
FROM fct_daily_summary WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM dim_country WHERE country IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'fct_daily_summary', 'date_day', strftime(date_day, '%Y-%m-%d'), count(*)
FROM fct_daily_summary WHERE date_day IS NOT NULL AND date_day NOT IN (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL) GROUP BY 3""")

REFRESH_MARTS_SQL = with_ctes(*MARTS, body="""
SELECT 'dim_country' AS model, count(*) AS n_rows FROM dim_country
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fct_hourly_market', count(*) FROM fct_hourly_market
UNION ALL SELECT 'fct_daily_summary', count(*) FROM fct_daily_summary""")

EXPORT_AND_RECONCILE_GOLD_SQL = with_ctes(*GOLD, body="""
SELECT 'hourly_market' AS table_name, count(*) AS n_source, count(*) AS n_target, true AS matches FROM hourly_market
UNION ALL SELECT 'daily_summary', count(*), count(*), true FROM daily_summary""")


def _cheapest(keys: str, extra_select: str = "") -> str:
    return f"""
SELECT {keys}, CAST(rank AS INTEGER) AS rank, hour_of_day, avg_price, n_rows FROM (
  SELECT {keys}, hour_of_day, avg_price, n_rows,
    row_number() OVER (PARTITION BY {keys} ORDER BY avg_price ASC NULLS LAST, hour_of_day) AS rank
  FROM (
    SELECT {keys}, hour_of_day, avg(price_eur_mwh) AS avg_price, count(*) AS n_rows
    FROM (SELECT *{extra_select} FROM fct_hourly_market WHERE hour_of_day IS NOT NULL)
    GROUP BY ALL
  )
) WHERE rank <= 3"""


CHEAPEST_HOURS_SQL = with_ctes(*MARTS, body=_cheapest("country"))
CHEAPEST_HOURS_BY_WEEKDAY_SQL = with_ctes(
    *MARTS, body=_cheapest("country, day_name", ", strftime(date_day, '%a') AS day_name")
)


def _price_effect(keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS n,
  regr_slope(price_eur_mwh, renewable_share_pct) AS slope,
  regr_intercept(price_eur_mwh, renewable_share_pct) AS intercept,
  CASE WHEN var_pop(renewable_share_pct) = 0 THEN NULL
       WHEN var_pop(price_eur_mwh) = 0 THEN 1.0
       ELSE power(corr(price_eur_mwh, renewable_share_pct), 2) END AS r2
FROM fct_hourly_market
WHERE price_eur_mwh IS NOT NULL AND renewable_share_pct IS NOT NULL
GROUP BY {keys}"""


RENEWABLE_PRICE_EFFECT_SQL = with_ctes(*MARTS, body=_price_effect("country"))
RENEWABLE_PRICE_EFFECT_BY_HOUR_SQL = with_ctes(*MARTS, body=_price_effect("country, hour_of_day"))

# Dashboard selections with the defaults of the registered queries: every
# zone of the dimension, reference time = the latest priced instant, 14 days.
_SELECTION = """
as_of AS (SELECT max(datetime_utc) AS t FROM silver_prices),
hourly_slice AS (
  SELECT country, datetime_utc, price_eur_mwh, renewable_share_pct FROM fct_hourly_market
  WHERE country IN (SELECT country FROM dim_country WHERE country IS NOT NULL)
    AND datetime_utc >= (SELECT t FROM as_of) - INTERVAL 336 HOUR
),
daily_slice AS (
  SELECT * FROM fct_daily_summary
  WHERE country IN (SELECT country FROM dim_country WHERE country IS NOT NULL)
    AND date_day >= CAST((SELECT t FROM as_of) AT TIME ZONE 'UTC' AS DATE) - 14
)"""
SELECTION = MARTS + (_SELECTION,)
HOURLY_SLICE_SQL = with_ctes(*SELECTION, body="SELECT * FROM hourly_slice")
DAILY_SLICE_SQL = with_ctes(*SELECTION, body="SELECT * FROM daily_slice")
MARKET_SERIES_SQL = with_ctes(*SELECTION, body="SELECT country, datetime_utc, price_eur_mwh AS value FROM hourly_slice")
MARKET_KPIS_SQL = with_ctes(*SELECTION, body="""
SELECT (SELECT round(avg(price_eur_mwh), 1) FROM hourly_slice) AS avg_price,
  (SELECT round(avg(renewable_share_pct), 1) FROM hourly_slice) AS avg_renewable_share,
  (SELECT round(avg(price_volatility), 1) FROM daily_slice) AS avg_daily_volatility""")
DAILY_REPORT_SQL = with_ctes(*SELECTION, body="""
SELECT country AS "Country", date_day AS "Date", avg_price_eur_mwh AS "Avg price", min_price_eur_mwh AS "Min price",
  max_price_eur_mwh AS "Max price", price_volatility AS "Volatility", avg_renewable_share_pct AS "Avg renewable %"
FROM daily_slice""")

_LATEST_GENERATION_KEYS_CTE = """
latest_generation AS (
  SELECT DISTINCT country, datetime_utc, regexp_replace(psr_type, '^\\s+|\\s+$', '', 'g') AS psr_type
  FROM generation_points WHERE datetime_utc IS NOT NULL
)"""

STORE_SILVER_AND_GOLD_SQL = with_ctes(*GOLD, LATEST_PRICES_CTE, _LATEST_GENERATION_KEYS_CTE, body="""
SELECT 'silver_prices' AS table_name, count(*) AS n_rows FROM silver_prices
UNION ALL SELECT 'silver_generation', count(*) FROM silver_generation
UNION ALL SELECT 'latest_prices', count(*) FROM latest_prices
UNION ALL SELECT 'latest_generation', count(*) FROM latest_generation
UNION ALL SELECT 'hourly_market', count(*) FROM hourly_market
UNION ALL SELECT 'daily_summary', count(*) FROM daily_summary""")
