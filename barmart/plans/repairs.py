"""Repair jobs for the core layer: backfills, restatements, compaction and company renames.

Each job writes a report of its changes before applying them, and returns that report.
An existing mart is refreshed afterwards.
"""

from pyspark.sql import DataFrame

from barmart.operators import payloads as intake
from barmart.operators.bars import filter_complete_bars, with_delivery_delay
from barmart.operators.companies import (
    classify_lookup_changes,
    unknown_tickers,
    find_invalid_edits,
)
from barmart.operators.core import find_duplicate_days, deduplicate_ticker_days
from barmart.operators.daily import summarise_archive, summarise_days
from barmart.operators.ticker_days import by_ticker_day, filter_by_ticker_days
from barmart.runtime import cached, collect_distinct_dates, materialized
from barmart.schemas import TICKER_DAY
from barmart.sources.tables import overwrite_table
from barmart.sources.warehouse import Warehouse

# A day's bars are expected in the next nightly load. A bar first delivered after that is late.
LATE_AFTER_DAYS = 1
_DELIVERED_LATE = (
    f"datediff(CAST(loaded_at AS DATE), CAST(ts AS DATE)) > {LATE_AFTER_DAYS}"
)


def backfill_core(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Upsert every completed ticker-day in ``payloads`` into core, using only its latest fetch.

    This recovers missed runs and later corrections, which daily loads never reprocess. Returns
    the upserted ticker-days with their ``origin``, 'inserted' or 'replaced'.
    """
    with cached(intake.prepare_payloads(payloads)) as prepared:
        warehouse.quarantine(intake.filter_invalid_payloads(prepared))
        past_day_bars = intake.explode_bars(
            intake.filter_valid_payloads(prepared)
        ).filter("day < run_date")
        summaries = summarise_days(
            past_day_bars, keys=["payload_id", "ticker", "run_date"]
        )
        latest_summaries = intake.get_latest_fetch(summaries, per=TICKER_DAY)
        report = _merge(
            warehouse, "backfill", latest_summaries, before=["'replaced' AS origin"]
        )
    return report.fillna({"origin": "inserted"})


def rebuild_core_from_on_time_bars(warehouse: Warehouse, archive: DataFrame) -> None:
    """Overwrite core with summaries of the on-time bars, reproducing the nightly loads."""
    on_time_bars = archive.filter(f"NOT ({_DELIVERED_LATE})")
    companies = warehouse.companies.read()
    warehouse.core.replace(
        summarise_archive(on_time_bars).join(companies, "ticker", "left")
    )


def restate_late_days(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Recompute only the ticker-days with late-arriving bars. Late duplicates do not count.

    Returns the new summaries alongside the previous values from core.
    """

    def summarise_with_delays(complete_bars: DataFrame) -> DataFrame:
        return summarise_days(
            with_delivery_delay(complete_bars),
            late_bars=f"count_if(delay_days > {LATE_AFTER_DAYS})",
            max_delay_days="max(delay_days)",
        )

    bars = filter_complete_bars(archive)
    candidate_days = bars.filter(_DELIVERED_LATE).select(*TICKER_DAY).distinct()
    summaries = by_ticker_day(
        filter_by_ticker_days(bars, candidate_days), summarise_with_delays
    )
    old_value_exprs = [
        "day_volume AS old_volume",
        "day_close AS old_close",
        "high AS old_high",
        "low AS old_low",
    ]
    return _merge(
        warehouse, "restatement", summaries.filter("late_bars > 0"), old_value_exprs
    )


def _merge(
    warehouse: Warehouse, job_name: str, summaries: DataFrame, before: list[str]
) -> DataFrame:
    """Upsert ``summaries`` into core, keeping existing company names, and return a change report.

    ``before`` lists SQL expressions over the replaced rows to include in the report.
    """
    warehouse.core.recover()
    with materialized(summaries) as updates:
        existing = deduplicate_ticker_days(
            warehouse.core.read(collect_distinct_dates(updates, "day"))
        )
        changes = updates.join(
            existing.selectExpr(*TICKER_DAY, "company", *before), TICKER_DAY, "left"
        )
        report = warehouse.report(job_name, changes)
    warehouse.core.upsert(report, ["ticker"])
    warehouse.refresh_mart()
    return report


def compact_core(warehouse: Warehouse) -> DataFrame:
    """Deduplicate core by ticker and day, rewriting only the partitions with duplicates.

    Returns the compacted ticker-days with their original ``stored_rows`` and ``distinct_rows``.
    """
    warehouse.core.recover()
    core = warehouse.core.read()
    deduplicated = deduplicate_ticker_days(core).join(
        find_duplicate_days(core), TICKER_DAY
    )
    report = warehouse.report("compaction", deduplicated)
    warehouse.core.upsert(report, ["ticker"])
    return report


def publish_company_names(warehouse: Warehouse, companies: DataFrame) -> None:
    """Set ``companies`` as the name lookup for reading core, and report unmatched tickers."""
    warehouse.use_names(companies)
    warehouse.unknown_tickers.replace(unknown_tickers(warehouse.core.read(), companies))
    warehouse.refresh_mart()


def upsert_company_renames(warehouse: Warehouse, renames: DataFrame) -> DataFrame:
    """Upsert renames into the lookup table and return each edited ticker with its ``action``."""
    overwrite_table(find_invalid_edits(renames), f"{warehouse.root}/quarantine/renames")
    warehouse.companies.recover()
    report = warehouse.report(
        "renames", classify_lookup_changes(warehouse.companies.read(), renames)
    )
    warehouse.companies.upsert(report.filter("action != 'unchanged'"), ["ticker"])
    warehouse.refresh_mart()
    return report
