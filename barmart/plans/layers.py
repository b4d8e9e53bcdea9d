"""Jobs that build a single layer from an archive, outside the nightly loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from barmart.functions.prices import is_finite
from barmart.functions.times import to_day
from barmart.operators import payloads as intake
from barmart.operators.bars import (
    filter_complete_bars,
    filter_incomplete_bars,
    is_complete,
    get_latest_bar_versions,
)
from barmart.operators.companies import unknown_tickers, with_company
from barmart.operators.daily import TiePolicy, summarise_archive
from barmart.operators.mart import summarise_latest_days
from barmart.runtime import cached, collect_distinct_dates
from barmart.schemas import BAR, BAR_DELIVERIES, DATE, LONG, STRING, TICKER_DAY, schema
from barmart.sources.csv_files import read_ticker_tables
from barmart.sources.tables import Table
from barmart.sources.warehouse import Warehouse


def store_snapshots(warehouse: Warehouse, payloads: DataFrame) -> Table:
    """Write the bars in ``payloads``, partitioned by run date and day. Other runs are unchanged."""
    snapshots_table = warehouse.table(
        "snapshots",
        schema(BAR, run_date=DATE, day=DATE),
        partition_by=["run_date", "day"],
        cluster_by=["ticker", "ts"],
    )
    run_dates = collect_distinct_dates(payloads, "run_date")
    with cached(intake.prepare_payloads(payloads)) as prepared:
        warehouse.quarantine(intake.filter_invalid_payloads(prepared), run_dates)
        snapshots_table.replace_dates(
            run_dates, intake.explode_bars(intake.select_snapshots(prepared))
        )
    return snapshots_table


def rebuild_core(
    warehouse: Warehouse,
    bars: DataFrame,
    companies: DataFrame,
    tie_policy: TiePolicy = TiePolicy.EARLIEST,
) -> None:
    """Overwrite core with daily summaries, quarantining incomplete bars and unknown tickers."""
    warehouse.rejected_bars.replace(filter_incomplete_bars(bars))
    with cached(summarise_archive(bars, tie_policy)) as summaries:
        warehouse.core.replace(with_company(summaries, companies))
        warehouse.unknown_tickers.replace(unknown_tickers(summaries, companies))


def build_keyed_mart(
    warehouse: Warehouse, bars: DataFrame, companies: DataFrame
) -> Table:
    """Rebuild the mart directly from a bar archive, adding a surrogate key for each ticker."""
    warehouse.use_ticker_keys()
    with cached(summarise_latest_days(bars)) as latest_summaries:
        warehouse.unknown_tickers.replace(unknown_tickers(latest_summaries, companies))
        warehouse.replace_mart(with_company(latest_summaries, companies))
    return warehouse.mart


def current_bars_table(warehouse: Warehouse) -> Table:
    """Return the target table of `merge_deliveries`: the latest bar per ticker and minute."""
    return warehouse.daily_table("current_bars", schema(BAR_DELIVERIES, versions=LONG))


def skipped_deliveries_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table of `merge_deliveries`, partitioned by arrival ``day``."""
    return warehouse.daily_table(
        "quarantine/deliveries", schema(BAR_DELIVERIES, reason=STRING)
    )


def merge_deliveries(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a batch of deliveries into the current bars, with corrections replacing old versions.

    Every version is logged and the affected ticker-days are recomputed from the log, so version
    counts stay exact even when batches are replayed or arrive out of order.
    """
    quarantine = skipped_deliveries_table(warehouse)
    with cached(
        filter_incomplete_bars(batch).withColumn("day", to_day("loaded_at"))
    ) as incomplete:
        quarantine.append(
            incomplete.exceptAll(
                quarantine.read(collect_distinct_dates(incomplete, "day"))
            )
        )
    version_log = warehouse.daily_table("bar_versions", BAR_DELIVERIES)
    with version_log.extended(
        _deduplicate_deliveries(filter_complete_bars(batch)), TICKER_DAY
    ) as affected:
        latest_bars = get_latest_bar_versions(_deduplicate_deliveries(affected.rows))
        current_bars_table(warehouse).replace_groups(latest_bars, affected)


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*BAR.names, "day").agg(
        expr("max(loaded_at) AS loaded_at")
    )


def migrate_ticker_tables(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite raw with the per-ticker CSV tables in ``folder``, without deduplicating.

    Returns per-ticker control totals of the stored rows, for reconciliation with the source tables.
    """
    raw_table = warehouse.daily_table("raw", BAR)
    raw_table.replace(
        read_ticker_tables(warehouse.spark, folder).withColumn("day", to_day("ts"))
    )
    return (
        raw_table.read()
        .groupBy("ticker")
        .agg(
            expr("count(*) AS bar_rows"),
            count_if(is_complete()).alias("complete_rows"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
            expr("sum(volume) AS total_volume"),
            F.max(when(is_finite("high_price"), col("high_price"))).alias("high"),
            F.min(when(is_finite("low_price"), col("low_price"))).alias("low"),
        )
    )
