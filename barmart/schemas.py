"""Schemas for the input tables and the three warehouse layers.

All timestamps are ``timestamp_ntz`` in exchange local time, regardless of the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


PRICES = ["open_price", "high_price", "low_price", "close_price"]
TICKER_DAY = ["ticker", "day"]

BAR = schema(
    ticker=STRING, ts=TIMESTAMP_NTZ, **dict.fromkeys(PRICES, DOUBLE), volume=LONG
)

# Metrics per ticker and day. The ``*_interval`` columns hold the minute of each maximum or minimum.
DAILY_METRICS = schema(
    day_volume=LONG,
    date_start=TIMESTAMP_NTZ,
    day_open=DOUBLE,
    date_end=TIMESTAMP_NTZ,
    day_close=DOUBLE,
    diff_exchange=DOUBLE,
    max_volume=LONG,
    max_volume_interval=TIMESTAMP_NTZ,
    high=DOUBLE,
    high_interval=TIMESTAMP_NTZ,
    low=DOUBLE,
    low_interval=TIMESTAMP_NTZ,
)
SUMMARY = schema(schema(date=TIMESTAMP_NTZ), DAILY_METRICS, ticker=STRING)
CORE = schema(SUMMARY, company=STRING)
MART = schema(
    date=TIMESTAMP_NTZ,
    ticker=STRING,
    company=STRING,
    day_volume=LONG,
    day_open=DOUBLE,
    day_close=DOUBLE,
    diff_exchange=DOUBLE,
    max_volume_interval=TIMESTAMP_NTZ,
    high_interval=TIMESTAMP_NTZ,
    low_interval=TIMESTAMP_NTZ,
)
KEYED_MART = schema(schema(ticker_key=LONG), MART)

# Input tables.
BAR_DELIVERIES = schema(BAR, loaded_at=TIMESTAMP_NTZ)
PAYLOADS = schema(payload_id=LONG, ticker=STRING, run_date=DATE, body=STRING)
CORE_HISTORY = schema(
    schema(trade_date=DATE), DAILY_METRICS, ticker=STRING, company=STRING
)
COMPANIES = schema(ticker=STRING, company=STRING)
COMPANY_RENAMES = schema(
    rename_id=LONG, ticker=STRING, company=STRING, changed_at=TIMESTAMP_NTZ
)
WATCHLISTS = schema(watchlist_id=LONG, ticker=STRING)
TRADING_DAYS = schema(trade_date=DATE, opens_at=TIMESTAMP_NTZ, closes_at=TIMESTAMP_NTZ)
