"""Declared schemas of the bar tables.

Schemas are declared rather than inferred so that streaming reads, CSV
snapshots and relational tables all bind columns by name with fixed types.
"""

from pyspark.sql import types as T

# Stored history: the conformed daily bar, one row per ticker per session
# (the natural key is not enforced; reruns may append repeats).
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("quote", T.StringType()),
        T.StructField("trade_ts", T.TimestampNTZType()),
        T.StructField("sector", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Raw fetched rows as the provider sends them: volume is a double and may
# be NaN or fractional, quote is the token as typed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("quote", T.StringType()),
        T.StructField("trade_ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

PRICE_COLUMNS = ["open", "high", "low", "close"]
EVENT_COLUMNS = ["dividends", "stock_splits"]

# One element of a wide multi-ticker download row.
PANEL_ELEMENT = T.StructType(
    [
        T.StructField("quote", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)
PANEL_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("row_ts", T.TimestampNTZType()),
        T.StructField("tickers", T.ArrayType(PANEL_ELEMENT)),
    ]
)

# A loaded bar keyed by calendar date, as produced by the loaders.
LOADED_BAR_COLUMNS = [
    "date",
    "quote",
    "sector",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "dividends",
    "stock_splits",
]
