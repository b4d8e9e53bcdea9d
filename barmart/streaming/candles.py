"""Build 15-minute candles from a stream of bars that arrive in ``loaded_at`` order.

Lateness is bounded here, so open candles and deduplication state are kept in the state store and
evicted by a watermark. Every complete bar ends up in a candle or in a side output.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from barmart.functions.times import to_utc_instant, floor_time
from barmart.operators.bars import ohlcv_aggregates, filter_complete_bars
from barmart.runtime import default_settings, is_local, materialized
from barmart.schemas import (
    BAR,
    BAR_DELIVERIES,
    DOUBLE,
    LONG,
    PRICES,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from barmart.sources.tables import Table
from barmart.sources.warehouse import Warehouse
from barmart.streaming.runner import Inbox, get_checkpoint_location

CANDLE_MINUTES = 15
MAX_DELAY_HOURS = 48
CANDLES = schema(
    ticker=STRING,
    bucket_start=TIMESTAMP_NTZ,
    **dict.fromkeys(PRICES, DOUBLE),
    volume=LONG,
    bar_count=LONG,
)

_ON_TIME = f"loaded_at BETWEEN ts AND timestampadd(HOUR, {MAX_DELAY_HOURS}, ts)"

# Use RocksDB because two days of market-wide bars do not fit on the heap. State eviction can wait
# for the next non-empty batch, since no output depends on the watermark.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def candles_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `start_candles`."""
    return warehouse.daily_table("candles", CANDLES)


def aggregate_streaming_candles(bars: DataFrame) -> DataFrame:
    """Deduplicate the stream's on-time bars and aggregate them into candles."""
    # Event time never exceeds the latest arrival time, so this watermark drops no on-time bars.
    watermark_delay = f"{MAX_DELAY_HOURS * 60 + CANDLE_MINUTES} minutes"
    return (
        filter_complete_bars(bars)
        .filter(_ON_TIME)
        .withColumn("event_time", to_utc_instant("ts"))
        .withWatermark("event_time", watermark_delay)
        .dropDuplicates([*BAR.names, "event_time"])
        .groupBy(
            window("event_time", f"{CANDLE_MINUTES} minutes"),
            "ticker",
            "day",
            floor_time("ts", CANDLE_MINUTES).alias("bucket_start"),
        )
        .agg(*ohlcv_aggregates(), expr("count(*) AS bar_count"))
        .drop("window")
    )


def rejected_bars_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for bars rejected by `start_candles`.

    The ``reason`` is 'too_early', 'too_late' or 'out_of_order'.
    """
    table_schema = schema(BAR_DELIVERIES, reason=STRING, batch=LONG)
    return warehouse.table(
        "quarantine/untimely_bars", table_schema, partition_by=["batch"]
    )


def start_candles(inbox: Inbox, warehouse: Warehouse) -> StreamingQuery:
    """Start a query that upserts every changed candle, including those still in progress."""
    spark = warehouse.spark
    bars = inbox.read(spark, BAR_DELIVERIES)
    # Union in the unaggregated bars so that both outputs come from the same micro-batches.
    combined = aggregate_streaming_candles(bars).unionByName(
        filter_complete_bars(bars), allowMissingColumns=True
    )
    writer = inbox.writer(combined, warehouse, "candles").outputMode("update")
    settings = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has its own state store; local mode does not need the default 200.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return writer.foreachBatch(partial(_store_batch, warehouse)).start()


def _store_batch(warehouse: Warehouse, both: DataFrame, batch_id: int) -> None:
    """Upsert the changed candles that are still open, and quarantine the rejected bars.

    ``both`` is the union of candle updates and input bars. A candle is closed once an earlier batch
    has produced a candle more than `MAX_DELAY_HOURS` newer. The watermark lags behind that cutoff,
    so any bar it drops belongs to a closed candle and is quarantined.
    """
    markers_dir = get_checkpoint_location(warehouse, "candles") / "newest"
    previous_markers = (markers_dir / str(batch_id - 1)).names()
    latest_bucket = max(map(int, previous_markers), default=None)
    bucket = to_utc_instant("coalesce(bucket_start, ts)").cast("long")
    is_closed = (
        lit(False)
        if latest_bucket is None
        else bucket < latest_bucket - MAX_DELAY_HOURS * 3600
    )
    reason = (
        when(expr("loaded_at < ts"), "too_early")
        .when(expr(f"NOT ({_ON_TIME})"), "too_late")
        .when(is_closed, "out_of_order")
    )
    is_candle = col("bucket_start").isNotNull()
    outputs = both.withColumn("reason", reason).filter(is_candle == isnull("reason"))
    # Materialize because the rows are read several times and the stateful plan must run only once.
    with materialized(outputs) as output_df:
        rejected = output_df.filter(~is_candle).withColumn(
            "batch", lit(batch_id).cast("long")
        )
        rejected_bars_table(warehouse).replace_partitions(rejected)
        changed = output_df.filter(is_candle)
        latest_by_day = dict(changed.groupBy("day").agg(F.max(bucket)).collect())
        candles = candles_table(warehouse)
        candles.upsert(changed, ["ticker", "bucket_start"], dates=sorted(latest_by_day))
    if bucket_starts := [*map(int, previous_markers), *latest_by_day.values()]:
        (markers_dir / str(batch_id)).mark(str(max(bucket_starts)))
