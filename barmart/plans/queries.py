"""Entry points that run the batch jobs on a directory of input tables.

Each job writes to ``out_dir`` (a new scratch directory by default) and returns a DataFrame read
back from its output.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.operators.companies import build_name_history
from barmart.operators.mart import build_mart, check_ticker_keys, build_ticker_dimension
from barmart.operators.watchlists import get_watched_tickers
from barmart.plans import layers, repairs, retention
from barmart.plans.fetch import LandingArea, fetch_snapshots
from barmart.runtime import (
    cached,
    collect_distinct_dates,
    resolve_output_dir,
    create_local_df,
)
from barmart.schemas import BAR, CORE, DATE, KEYED_MART, SUMMARY, TICKER_DAY, schema
from barmart.sources import inputs
from barmart.sources.arrivals import batch_by_arrival_date
from barmart.sources.price_feed import RecordedPriceSource
from barmart.sources.tables import overwrite_table
from barmart.sources.warehouse import Warehouse


def _init_warehouse_with_history(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    """Return the warehouse at ``out_dir``, seeding core from ``core_history`` if it is new."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    warehouse.core.seed(inputs.read_core_history(spark, data_dir))
    return warehouse


def fetch_intraday_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fetch every watched ticker into the landing area, replaying the latest recorded run."""
    landing = LandingArea(spark, resolve_output_dir(spark, out_dir))
    source = RecordedPriceSource.latest_run(inputs.read_payloads(spark, data_dir))
    tickers = get_watched_tickers(inputs.read_watchlists(spark, data_dir))
    return fetch_snapshots(landing, source, tickers, source.run_date)


def load_raw_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every run's responses into typed bars, partitioned by run date and day."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    snapshots_table = layers.store_snapshots(
        warehouse, inputs.read_payloads(spark, data_dir)
    )
    return snapshots_table.read().selectExpr("ticker", "run_date", *BAR.names[1:])


def daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the core layer from the bar archive: one summary per known ticker and day."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    bars = inputs.read_bars(spark, data_dir)
    layers.rebuild_core(warehouse, bars, inputs.read_companies(spark, data_dir))
    return warehouse.core.read().drop("day")


def latest_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart with each ticker's latest day in the core history."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    warehouse.replace_mart(build_mart(inputs.read_core_history(spark, data_dir)))
    return warehouse.mart.read()


def bars_to_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the mart of each ticker's latest day, with a surrogate key, from the bar archive."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    bars = inputs.read_bars(spark, data_dir)
    return layers.build_keyed_mart(
        warehouse, bars, inputs.read_companies(spark, data_dir)
    ).read()


def ticker_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dimension table referenced by the mart's surrogate key."""
    dimension = build_ticker_dimension(
        inputs.read_bars(spark, data_dir),
        inputs.read_core_history(spark, data_dir),
        inputs.read_companies(spark, data_dir),
    )
    with cached(dimension):
        check_ticker_keys(dimension)
        return overwrite_table(
            dimension, f"{resolve_output_dir(spark, out_dir)}/tickers"
        )


def raw_archive_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date | None = None,
    keep_days: int = retention.KEEP_DAYS,
) -> DataFrame:
    """Expire old days from a stored copy of the archive, after backfilling missing core summaries.

    ``today`` defaults to the date of the latest delivery.
    """
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    bars = inputs.read_bars(spark, data_dir)
    recent_core = inputs.read_core_history(spark, data_dir, "core_recent")
    warehouse.core.seed(inputs.read_core_history(spark, data_dir).union(recent_core))
    retention.deliveries_table(warehouse).seed(retention.with_archive_day(bars))
    if today := today or bars.selectExpr("date(max(loaded_at))").first()[0]:
        retention.expire_deliveries(warehouse, today, keep_days)
    return warehouse.report(
        "retention", retention.build_retention_report(warehouse, bars)
    )


def core_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the completed days of all runs into the history; ``origin`` marks what changed."""
    warehouse = _init_warehouse_with_history(spark, data_dir, out_dir)
    upserted = repairs.backfill_core(warehouse, inputs.read_payloads(spark, data_dir))
    return (
        warehouse.core.read()
        .join(upserted.select(*TICKER_DAY, "origin"), TICKER_DAY, "left")
        .selectExpr(*SUMMARY.names, "coalesce(origin, 'kept') AS origin")
    )


def late_bar_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build core from on-time bars, restate days with late arrivals, and return the changes."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    bars = inputs.read_bars(spark, data_dir)
    repairs.rebuild_core_from_on_time_bars(warehouse, bars)
    volume_close_columns = ["old_volume", "day_volume", "old_close", "day_close"]
    high_low_columns = ["old_high", "high", "old_low", "low"]
    restated = repairs.restate_late_days(warehouse, bars)
    return restated.select(
        *TICKER_DAY,
        "late_bars",
        "max_delay_days",
        *volume_close_columns,
        *high_low_columns,
    )


def raw_bar_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archive in batches, keeping the latest bar per ticker and minute."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    bars = inputs.read_bars(spark, data_dir)
    for batch in batch_by_arrival_date(bars, "loaded_at", batches=2).values():
        layers.merge_deliveries(warehouse, batch)
    return layers.current_bars_table(warehouse).read().drop("day")


def core_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the history by ticker and day, and return it with the original row counts."""
    warehouse = _init_warehouse_with_history(spark, data_dir, out_dir)
    count_columns = ["stored_rows", "distinct_rows"]
    compacted = repairs.compact_core(warehouse).select(*TICKER_DAY, *count_columns)
    core = warehouse.core.read().join(compacted, TICKER_DAY, "left")
    return core.selectExpr(
        *CORE.names, *(f"coalesce({name}, 1) AS {name}" for name in count_columns)
    )


def relabel_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the current company names and return the full history labelled with them."""
    warehouse = _init_warehouse_with_history(spark, data_dir, out_dir)
    repairs.publish_company_names(warehouse, inputs.read_companies(spark, data_dir))
    return warehouse.labelled_core().selectExpr(*CORE.names, "label_status")


def company_lookup_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending renames into the lookup table and return it with each ticker's ``action``."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    warehouse.companies.seed(inputs.read_companies(spark, data_dir))
    changes = repairs.upsert_company_renames(
        warehouse, inputs.read_company_renames(spark, data_dir)
    )
    return (
        warehouse.companies.read()
        .join(changes.drop("company"), "ticker", "left")
        .selectExpr(
            "ticker", "company", "coalesce(action, 'unchanged') AS action", "changed_at"
        )
    )


def company_name_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each ticker's company names with their validity periods (SCD Type 2)."""
    history = build_name_history(
        inputs.read_companies(spark, data_dir),
        inputs.read_company_renames(spark, data_dir),
    )
    return overwrite_table(
        history, f"{resolve_output_dir(spark, out_dir)}/company_names"
    )
