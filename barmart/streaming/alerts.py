"""Watchlist alerts for large price moves within a one-minute bar."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barmart.functions.prices import diff_exchange
from barmart.operators.bars import filter_complete_bars, filter_priced_bars
from barmart.operators.watchlists import join_watchlists
from barmart.schemas import BAR_DELIVERIES, DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from barmart.sources.tables import Table
from barmart.sources.warehouse import Warehouse
from barmart.streaming.runner import Inbox

MIN_MOVE_PERCENT = 1
ALERTS = schema(
    watchlist_id=LONG,
    ticker=STRING,
    ts=TIMESTAMP_NTZ,
    open_price=DOUBLE,
    close_price=DOUBLE,
    diff_exchange=DOUBLE,
)


def alert_log_table(warehouse: Warehouse) -> Table:
    """Return the append-only table written by `start_alerts`."""
    return warehouse.daily_table("alerts", ALERTS)


def filter_large_moves(bars: DataFrame) -> DataFrame:
    """Return bars whose absolute open-to-close change is at least `MIN_MOVE_PERCENT`."""
    return (
        filter_complete_bars(filter_priced_bars(bars))
        .select("ticker", "day", "ts", "open_price", "close_price")
        .withColumn("diff_exchange", diff_exchange("open_price", "close_price"))
        .filter(f"abs(diff_exchange) >= {MIN_MOVE_PERCENT}")
    )


def log_alerts(warehouse: Warehouse, moves: DataFrame, watchlists: DataFrame) -> None:
    """Append one alert per price move and matching watchlist, skipping those already logged."""
    alert_log_table(warehouse).append_unseen(
        join_watchlists(moves.distinct(), watchlists), ALERTS.names
    )


def start_alerts(
    inbox: Inbox, warehouse: Warehouse, watchlists: DataFrame
) -> StreamingQuery:
    """Alert each watchlist exactly once per price move, even if bars are late or duplicated."""
    moves = filter_large_moves(inbox.read(warehouse.spark, BAR_DELIVERIES))
    writer = inbox.writer(moves, warehouse, "alerts")
    return writer.foreachBatch(
        lambda batch_df, _: log_alerts(warehouse, batch_df, watchlists)
    ).start()
