"""Incrementally update core and the mart from a stream of bars."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barmart.operators.bars import filter_complete_bars, deduplicate_bars
from barmart.operators.companies import unknown_tickers, with_company
from barmart.operators.daily import summarise_days
from barmart.operators.mart import get_latest_days, with_ticker_key
from barmart.runtime import materialized
from barmart.schemas import BAR, BAR_DELIVERIES, TICKER_DAY
from barmart.sources.warehouse import Warehouse
from barmart.streaming.runner import Inbox


def update_core(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Archive the batch's new bars and recompute the summaries of the affected ticker-days."""
    with warehouse.archive.extended(deduplicate_bars(batch_df), TICKER_DAY) as affected:
        summaries = summarise_days(affected.rows).join(
            warehouse.companies.read(), "ticker", "left"
        )
        warehouse.core.replace_groups(summaries, affected)


def start_daily_summaries(inbox: Inbox, warehouse: Warehouse) -> StreamingQuery:
    """Start a query that maintains core, recomputing earlier days when late bars arrive."""
    writer = inbox.writer(
        inbox.read(warehouse.spark, BAR_DELIVERIES), warehouse, "daily_summaries"
    )
    return writer.foreachBatch(
        lambda batch_df, _: update_core(warehouse, batch_df)
    ).start()


def update_mart(
    warehouse: Warehouse, batch_df: DataFrame, companies: DataFrame
) -> None:
    """Upsert the latest daily summary of each known ticker in the batch into the mart.

    Bars older than the ticker's current day in the mart cannot affect it and are discarded.
    """
    state_table = warehouse.daily_table("mart_bars", BAR)
    warehouse.mart.recover()
    mart_days = warehouse.mart.read().selectExpr(
        "ticker", "CAST(date AS DATE) AS shown_day"
    )
    latest_days = get_latest_days(filter_complete_bars(batch_df))
    to_update = latest_days.join(mart_days, "ticker", "left").filter(
        "shown_day IS NULL OR day >= shown_day"
    )
    with materialized(to_update.select(*TICKER_DAY)) as ticker_days:
        warehouse.unknown_tickers.append_unseen(
            unknown_tickers(ticker_days, companies), ["ticker"]
        )
        bars = deduplicate_bars(batch_df).join(ticker_days, TICKER_DAY, "semi")
        with state_table.extended(bars, TICKER_DAY) as affected:
            summaries = with_company(summarise_days(affected.rows), companies)
            warehouse.mart.upsert(with_ticker_key(summaries), ["ticker"])


def start_live_mart(
    inbox: Inbox, warehouse: Warehouse, companies: DataFrame
) -> StreamingQuery:
    """Start a query that maintains each known ticker's latest day in the mart."""
    writer = inbox.writer(
        inbox.read(warehouse.spark, BAR_DELIVERIES), warehouse, "live_mart"
    )
    return writer.foreachBatch(
        lambda batch_df, _: update_mart(warehouse, batch_df, companies)
    ).start()
