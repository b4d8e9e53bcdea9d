"""Streaming jobs that process snapshot payloads from the landing area."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from barmart.functions.times import previous_calendar_day
from barmart.operators import payloads as intake
from barmart.operators.daily import summarise_days
from barmart.runtime import cached, collect_distinct_dates
from barmart.schemas import BAR, DATE, LONG, STRING, TICKER_DAY, schema
from barmart.sources.warehouse import Warehouse
from barmart.streaming.runner import Inbox, get_checkpoint_location

# When files are partitioned by run_date, Spark returns that column last regardless of schema order.
_INCOMING_PAYLOADS = schema(payload_id=LONG, ticker=STRING, body=STRING, run_date=DATE)


def apply_snapshots(warehouse: Warehouse, payloads: DataFrame) -> list[date]:
    """Upsert the day before each payload's run date into core, and return those days.

    The id of every applied snapshot is logged, so a late-arriving older snapshot cannot overwrite
    newer data. A newer snapshot with no bars for the day deletes the row.
    """
    applied_log = warehouse.table(
        "offers", schema(ticker=STRING, payload_id=LONG, day=DATE), partition_by=["day"]
    )
    run_dates = collect_distinct_dates(payloads, "run_date")
    days = [run_date - timedelta(days=1) for run_date in run_dates]
    with (
        cached(intake.prepare_payloads(payloads)) as prepared,
        cached(
            _build_candidate_summaries(prepared, warehouse.companies.read())
        ) as candidates,
    ):
        unknown = candidates.filter("known IS NULL").withColumn(
            "reason", lit("unknown_ticker")
        )
        warehouse.quarantine(
            intake.filter_invalid_payloads(prepared).unionByName(unknown, True),
            run_dates,
        )
        already_applied = applied_log.read(days).toDF("old_ticker", "old_id", "old_day")
        is_superseded = expr(
            "ticker = old_ticker AND day = old_day AND payload_id < old_id"
        )
        updates = candidates.filter("known").join(
            already_applied, is_superseded, "left_anti"
        )
        has_no_bars = isnull("day_volume")
        warehouse.core.upsert(
            updates.filter(~has_no_bars), ["ticker"], updates.filter(has_no_bars), days
        )
        applied_log.append(candidates.filter("known"))
    return days


def _build_candidate_summaries(prepared: DataFrame, companies: DataFrame) -> DataFrame:
    """Summarise the day before each run from each ticker's latest snapshot.

    Metrics are null if the snapshot has no bars for that day.
    """
    bars = (
        intake.filter_valid_payloads(prepared)
        .withColumn("day", previous_calendar_day("run_date"))
        .selectExpr(
            "* EXCEPT (bars)", "inline_outer(filter(bars, bar -> date(bar.ts) = day))"
        )
    )
    summaries = summarise_days(bars, keys=["payload_id", "ticker", "run_date"])
    company_lookup = companies.withColumn("known", lit(True))
    return intake.get_latest_fetch(summaries, per=TICKER_DAY).join(
        company_lookup, "ticker", "left"
    )


def start_incremental_load(
    inbox: Inbox, warehouse: Warehouse, companies: DataFrame
) -> StreamingQuery:
    """Apply snapshots to core and mart as they arrive, instead of on the nightly schedule.

    The mart is rebuilt at startup if there is no checkpoint or the company names have changed.
    Each micro-batch merges only the affected days into it.
    """
    job_name = "incremental_load"
    if not (
        get_checkpoint_location(warehouse, job_name).exists()
        and warehouse.has_names(companies)
    ):
        warehouse.use_names(companies)
        if warehouse.core.exists():
            warehouse.rebuild_mart()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_days = set(warehouse.core.dates())
        days = apply_snapshots(warehouse, batch_df)
        warehouse.advance_mart(days, all_new=existing_days.isdisjoint(days))

    writer = inbox.writer(
        inbox.read(warehouse.spark, _INCOMING_PAYLOADS), warehouse, job_name
    )
    return writer.foreachBatch(process_batch).start()


def archive_payloads(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Archive bars from valid payloads and quarantine invalid payloads, skipping duplicates."""
    with cached(intake.prepare_payloads(payloads)) as prepared:
        warehouse.quarantine(intake.filter_invalid_payloads(prepared))
        bars = intake.explode_bars(intake.filter_valid_payloads(prepared)).selectExpr(
            *BAR.names, "day"
        )
        warehouse.archive.append_unseen(bars.distinct(), BAR.names)


def start_payload_ingest(inbox: Inbox, warehouse: Warehouse) -> StreamingQuery:
    """Ingest overlapping snapshots into an archive with one row per distinct version of a bar."""
    writer = inbox.writer(
        inbox.read(warehouse.spark, _INCOMING_PAYLOADS), warehouse, "payload_ingest"
    )
    return writer.foreachBatch(
        lambda batch_df, _: archive_payloads(warehouse, batch_df)
    ).start()
