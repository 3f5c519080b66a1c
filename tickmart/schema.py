"""Declared schemas of the tables the jobs read and write.

Bars are read with these schemas rather than inferred ones, so a malformed
file cannot silently change a column's type.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(9, 4)

BAR_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume", "symbol"]
MEASURES = ["open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]

BAR_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("open", PRICE),
        StructField("high", PRICE),
        StructField("low", PRICE),
        StructField("close", PRICE),
        StructField("volume", LongType()),
        StructField("symbol", StringType()),
    ]
)

LANDED_BAR_SCHEMA = StructType(BAR_SCHEMA.fields + [StructField("load_id", LongType())])

SILVER_SCHEMA = StructType(BAR_SCHEMA.fields + [StructField("date", DateType())])

TRADE_SCHEMA = StructType(
    [
        StructField("trade_id", LongType()),
        StructField("symbol", StringType()),
        StructField("ts", TimestampType()),
        StructField("price", PRICE),
        StructField("size", LongType()),
        StructField("venue", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

FEED_LOADS_SCHEMA = StructType(
    [
        StructField("load_id", LongType()),
        StructField("file_name", StringType()),
        StructField("symbol", StringType()),
        StructField("mode", StringType()),
        StructField("store", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("as_of", DateType()),
    ]
)

FEED_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

FEED_RESPONSES_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("symbol", StringType()),
        StructField("function", StringType()),
        StructField("interval", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

SETTINGS_SCHEMA = StructType(
    [StructField("key", StringType()), StructField("value", StringType())]
)

SETTINGS_CHANGES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)

MART_COLUMNS = [
    "symbol",
    "total_volume",
    "opening_rate",
    "closing_rate",
    "percent_diff",
    "date",
    "max_volume_time_interval",
    "max_close_time_interval",
    "min_close_time_interval",
]

MART_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("total_volume", LongType()),
        StructField("opening_rate", PRICE),
        StructField("closing_rate", PRICE),
        StructField("percent_diff", DecimalType(17, 2)),
        StructField("date", StringType()),
        StructField("max_volume_time_interval", StringType()),
        StructField("max_close_time_interval", StringType()),
        StructField("min_close_time_interval", StringType()),
    ]
)

EXTREME_FLAGS = ["is_first", "is_last", "is_max_volume", "is_max_close", "is_min_close"]
EXTREME_MARKS_SCHEMA = StructType(
    BAR_SCHEMA.fields + [StructField(f, BooleanType()) for f in EXTREME_FLAGS]
)

TABLE_SCHEMAS = {
    "price_bars": LANDED_BAR_SCHEMA,
    "trades": TRADE_SCHEMA,
    "feed_loads": FEED_LOADS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "feed_responses": FEED_RESPONSES_SCHEMA,
    "app_settings": SETTINGS_SCHEMA,
    "settings_changes": SETTINGS_CHANGES_SCHEMA,
}
