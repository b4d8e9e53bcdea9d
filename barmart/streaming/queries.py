"""Entry points that run the streaming jobs by replaying input tables in arrival order.

Each writes under ``out_dir``, by default a new scratch folder, and returns its final table.
Rerunning with the same folder resumes from the checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barmart.operators.watchlists import get_watched_tickers
from barmart.plans.fetch import LandingArea
from barmart.runtime import resolve_output_dir
from barmart.schemas import CORE, SUMMARY
from barmart.sources.inputs import (
    read_bars,
    read_companies,
    read_payloads,
    read_watchlists,
)
from barmart.sources.price_feed import RecordedPriceSource
from barmart.sources.warehouse import Warehouse
from barmart.streaming import alerts, bursts, candles, layers, snapshots
from barmart.streaming.poller import Poller
from barmart.streaming.runner import StreamJob, replay_archive


def _replay_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None, *jobs: StreamJob
) -> Warehouse:
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    replay_archive(read_bars(spark, data_dir), "loaded_at", warehouse, "bars", jobs)
    return warehouse


def _replay_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None, *jobs: StreamJob
) -> Warehouse:
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    replay_archive(
        read_payloads(spark, data_dir), "run_date", warehouse, "payloads", jobs
    )
    return warehouse


def stream_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each snapshot to core and mart as it arrives, and return the final core table."""
    job = partial(
        snapshots.start_incremental_load, companies=read_companies(spark, data_dir)
    )
    return (
        _replay_payloads(spark, data_dir, out_dir, job)
        .labelled_core()
        .select(*CORE.names)
    )


def stream_payload_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest overlapping snapshots into a deduplicated bar archive."""
    warehouse = _replay_payloads(
        spark, data_dir, out_dir, snapshots.start_payload_ingest
    )
    return warehouse.archive.read().drop("day")


def stream_daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update core as bars arrive, recomputing earlier days for late bars."""
    warehouse = _replay_bars(spark, data_dir, out_dir, layers.start_daily_summaries)
    return warehouse.core.read().selectExpr(*SUMMARY.names)


def stream_live_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a live mart of each ticker's latest trading day as bars arrive."""
    job = partial(layers.start_live_mart, companies=read_companies(spark, data_dir))
    return _replay_bars(spark, data_dir, out_dir, job).mart.read()


def stream_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build 15-minute candles from incoming bars, quarantining those over 48 hours late."""
    warehouse = _replay_bars(spark, data_dir, out_dir, candles.start_candles)
    return candles.candles_table(warehouse).read().drop("day")


def stream_trading_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each ticker's bars into bursts separated by over 15 minutes of inactivity."""
    warehouse = _replay_bars(spark, data_dir, out_dir, bursts.start_bursts)
    return bursts.bursts_table(warehouse).read().drop("day")


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert each watchlist exactly once when one of its tickers moves at least 1% in a minute."""
    job = partial(alerts.start_alerts, watchlists=read_watchlists(spark, data_dir))
    return (
        alerts.alert_log_table(_replay_bars(spark, data_dir, out_dir, job))
        .read()
        .drop("day")
    )


def stream_live_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, quota: int = 5_000
) -> DataFrame:
    """Simulate one day of continuous polling against the latest recorded run.

    Runs back-to-back ticks of up to ``quota`` calls until no watched ticker is pending.
    Returns the day's fetch report.
    """
    landing = LandingArea(spark, resolve_output_dir(spark, out_dir))
    source = RecordedPriceSource.latest_run(read_payloads(spark, data_dir))
    load_watchlists = partial(read_watchlists, spark, data_dir)
    poller = Poller(
        landing, source, load_watchlists, quota, today=lambda: source.run_date
    )
    poller.drain()
    return landing.report(get_watched_tickers(load_watchlists()), source.run_date)
