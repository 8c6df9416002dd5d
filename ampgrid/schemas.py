"""Explicit schemas of every stored table; nothing is inferred."""

from pyspark.sql import types as T


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, TS, D, B, BOOL, DATE, I, L = (
    T.StringType(),
    T.TimestampType(),
    T.DoubleType(),
    T.BinaryType(),
    T.BooleanType(),
    T.DateType(),
    T.IntegerType(),
    T.LongType(),
)

# Parsed point rows as appended to the history, with lineage.
PRICE_POINTS = _struct(
    ("country", S), ("datetime_utc", TS), ("price_eur_mwh", D),
    ("resolution", S), ("loaded_at", TS), ("source_file", S),
)
GENERATION_POINTS = _struct(
    ("country", S), ("datetime_utc", TS), ("psr_type", S), ("quantity_mw", D),
    ("resolution", S), ("loaded_at", TS), ("source_file", S),
)
# A landed-file listing, the shape of Spark's binaryFile source.
MARKET_FILES = _struct(("path", S), ("modification_time", TS), ("length", L), ("content", B))
FETCH_LOG = _struct(
    ("fetch_id", L), ("feed", S), ("country", S), ("target_day", DATE),
    ("window_start", TS), ("window_end", TS), ("attempted_at", TS),
    ("status", S), ("error", S), ("payload", B),
)

# Silver.
PRICES = _struct(("country", S), ("datetime_utc", TS), ("price_eur_mwh", D))
GENERATION = _struct(
    ("country", S), ("datetime_utc", TS), ("psr_type", S), ("psr_type_name", S),
    ("is_renewable", BOOL), ("quantity_mw", D),
)
LATEST_PRICES = _struct(("country", S), ("datetime_utc", TS), ("price_eur_mwh", D), ("loaded_at", TS))
LATEST_GENERATION = _struct(
    ("country", S), ("datetime_utc", TS), ("psr_type", S), ("psr_type_name", S),
    ("is_renewable", BOOL), ("quantity_mw", D), ("loaded_at", TS),
)

# Gold.
GENERATION_MIX = _struct(
    ("country", S), ("datetime_utc", TS), ("total_generation_mw", D),
    ("renewable_generation_mw", D), ("renewable_share_pct", D),
)
HOURLY_MARKET = _struct(
    ("country", S), ("datetime_utc", TS), ("price_eur_mwh", D), ("total_generation_mw", D),
    ("renewable_generation_mw", D), ("renewable_share_pct", D),
)
DAILY_SUMMARY = _struct(
    ("country", S), ("date", DATE), ("avg_price_eur_mwh", D), ("min_price_eur_mwh", D),
    ("max_price_eur_mwh", D), ("price_volatility", D), ("avg_renewable_share_pct", D),
)

# Marts.
DIM_COUNTRY = _struct(("country", S), ("country_name", S))
DIM_DATE = _struct(
    ("date_day", DATE), ("year", I), ("month", I), ("month_name", S),
    ("day_of_month", I), ("day_name", S), ("is_weekend", BOOL),
)
FCT_HOURLY_MARKET = _struct(
    ("country", S), ("date_day", DATE), ("datetime_utc", TS), ("hour_of_day", I),
    ("price_eur_mwh", D), ("total_generation_mw", D), ("renewable_generation_mw", D),
    ("renewable_share_pct", D),
)
FCT_DAILY_SUMMARY = _struct(
    ("country", S), ("date_day", DATE), ("avg_price_eur_mwh", D), ("min_price_eur_mwh", D),
    ("max_price_eur_mwh", D), ("price_volatility", D), ("avg_renewable_share_pct", D),
)
