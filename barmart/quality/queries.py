"""Data quality audits that run against a directory of input tables.

Audits that quarantine rows write under ``out_dir``, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from barmart.operators.ticker_days import by_ticker_day
from barmart.quality import archive, history, responses
from barmart.runtime import resolve_output_dir
from barmart.sources.inputs import (
    read_bars,
    read_companies,
    read_core_history,
    read_payloads,
    read_trading_days,
    read_watchlists,
)
from barmart.sources.warehouse import Warehouse


def validate_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every payload before loading and quarantine the invalid ones."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    return responses.classify_payloads(warehouse, read_payloads(spark, data_dir))


def payload_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that fail payload validation, so they can be fixed or reported upstream."""
    return responses.find_invalid_values(read_payloads(spark, data_dir))


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the watched tickers with a valid, invalid or missing response for each day."""
    return responses.compute_fetch_coverage(
        read_payloads(spark, data_dir), read_watchlists(spark, data_dir)
    )


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that the source added, changed or removed between consecutive snapshots."""
    return responses.diff_snapshots(read_payloads(spark, data_dir))


def reconcile_raw_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with the latest source snapshot, per ticker and day."""
    return responses.reconcile_archive(
        read_payloads(spark, data_dir), read_bars(spark, data_dir)
    )


def bar_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count invalid bars per ticker and validation rule, and quarantine them."""
    return archive.audit_bars(
        Warehouse(spark, resolve_output_dir(spark, out_dir)),
        read_bars(spark, data_dir),
        read_trading_days(spark, data_dir),
    )


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness per ticker, since the mart serves stale data without warning."""
    return archive.compute_freshness(
        read_bars(spark, data_dir),
        read_companies(spark, data_dir),
        read_trading_days(spark, data_dir),
    )


def intraday_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of an hour or more within trading sessions, which suggest halts or feed outages."""
    return archive.find_intraday_gaps(
        read_bars(spark, data_dir), read_trading_days(spark, data_dir)
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices over 20% from the daily median, which would corrupt the high, low or close."""
    bars = read_bars(spark, data_dir)
    return by_ticker_day(bars, archive.spikes, crowded_transform=archive.crowded_spikes)


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many nights each day's bars took to arrive, to size the restatement window."""
    return archive.compute_arrival_delays(read_bars(spark, data_dir))


def ticker_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars and watchlist entries whose tickers fail to match only due to case or padding."""
    return archive.find_misspelled_tickers(
        read_bars(spark, data_dir),
        read_watchlists(spark, data_dir),
        read_companies(spark, data_dir),
    )


def core_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored summaries that no longer match the archive, such as those of partial days."""
    return history.detect_summary_drift(
        read_core_history(spark, data_dir), read_bars(spark, data_dir)
    )


def core_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored summaries that are duplicated, conflicting, incomplete or invalid."""
    return history.find_integrity_issues(read_core_history(spark, data_dir))


def missing_core_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of trading days missing from each ticker's history, for backfilling."""
    return history.find_missing_day_ranges(
        read_core_history(spark, data_dir), read_trading_days(spark, data_dir)
    )
