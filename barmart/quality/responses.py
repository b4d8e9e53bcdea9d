"""Data quality audits of price source responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from barmart.functions.times import is_on_days
from barmart.operators import payloads as intake
from barmart.operators.ticker_days import by_ticker_day
from barmart.operators.watchlists import get_watched_tickers
from barmart.runtime import cached, collect_distinct_dates, materialize
from barmart.schemas import BAR, PRICES, TICKER_DAY
from barmart.sources.warehouse import Warehouse

_SNAPSHOT_PAIR_KEYS = ["ticker", "run_date", "previous_run_date"]


def classify_payloads(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Quarantine invalid payloads, then write and return the status of every payload."""
    status_df = intake.parse_payloads(payloads).selectExpr(
        "payload_id",
        "ticker",
        "run_date",
        "status",
        "bigint(array_size(bars)) AS entries",
        "bigint(array_size(invalid_entries)) AS bad_entries",
        "IF(status = 'ok', NULL, body) AS body",
    )
    with cached(status_df):
        warehouse.quarantine(intake.filter_invalid_payloads(status_df))
        return warehouse.report("payload_status", status_df.drop("body"))


def find_invalid_values(payloads: DataFrame) -> DataFrame:
    """Return one row for each 'missing' or 'invalid' value in a payload entry.

    Invalid payloads are parsed a second time to preserve the original text of their numbers.
    """
    invalid_payloads = (
        intake.parse_payloads(payloads)
        .filter("status = 'bad_value'")
        .select(*payloads.columns)
    )
    stack_args = ", ".join(
        f"'{field.label}', {field.text('entry')}, {field.valid('entry')}"
        for field in intake.ENTRY_FIELDS
    )
    stack_expr = f"stack({len(intake.ENTRY_FIELDS)}, {stack_args})"
    return (
        intake.parse_payloads(intake.with_quoted_numbers(invalid_payloads))
        .selectExpr("payload_id", "ticker", "explode(invalid_entries) AS entry")
        .selectExpr("*", f"{stack_expr} AS (field, raw_value, valid)")
        .filter("valid IS NOT TRUE")
        .selectExpr(
            "payload_id",
            "entry.key AS entry_name",
            "field",
            "ticker",
            "IF(raw_value IS NULL, 'missing', 'invalid') AS problem",
            "raw_value",
        )
    )


def compute_fetch_coverage(payloads: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Count watched tickers by fetch outcome for every date from the first run to the last."""
    watched_tickers = get_watched_tickers(watchlists)
    fetches = (
        intake.parse_payloads(payloads)
        .groupBy("ticker", "run_date")
        .agg(
            expr("any(status = 'ok') AS sound"),
            expr("min_by(status = 'ok', payload_id) AS sound_at_once"),
        )
    )
    outcome_conditions = {
        "loaded": "watched AND sound",
        "failed": "watched AND NOT sound",
        "recovered": "watched AND sound AND NOT sound_at_once",
        "unexpected": "watched IS NULL",
    }
    counts_per_run = (
        fetches.join(watched_tickers.withColumn("watched", lit(True)), "ticker", "left")
        .groupBy("run_date")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in outcome_conditions.items()
            )
        )
    )
    date_spine = payloads.selectExpr(
        "explode(sequence(min(run_date), max(run_date))) AS run_date"
    )
    return (
        date_spine.join(counts_per_run, "run_date", "left")
        .fillna(0)
        .withColumn("expected", watched_tickers.selectExpr("count(*)").scalar())
        .selectExpr(
            "run_date",
            "expected",
            "loaded",
            "failed",
            "expected - loaded - failed AS absent",
            "recovered",
            "unexpected",
        )
    )


def diff_snapshots(payloads: DataFrame) -> DataFrame:
    """Return the bars 'added', 'changed' or 'removed' between a ticker's consecutive snapshots.

    Only the time range covered by both snapshots is compared. Runs are paired using only their
    dates, so a ticker's snapshots are distributed across tasks. Each pair is compared within one
    task, without shuffling individual bars.
    """
    overlapping_bars = _get_overlapping_bars(
        materialize(intake.select_snapshots(intake.prepare_payloads(payloads)))
    )
    value_cols = [*PRICES, "volume"]
    comparison_df = overlapping_bars.groupBy(*_SNAPSHOT_PAIR_KEYS, "ts").agg(
        *(
            expr(f"max(IF(is_old, {column}, NULL)) AS old_{column}")
            for column in value_cols
        ),
        *(
            expr(f"max(IF(is_old, NULL, {column})) AS new_{column}")
            for column in value_cols
        ),
    )
    change_condition = " OR ".join(
        f"old_{column} IS DISTINCT FROM new_{column}" for column in value_cols
    )
    return comparison_df.filter(change_condition).selectExpr(
        "ticker",
        "run_date",
        "ts",
        "previous_run_date",
        """CASE WHEN old_volume IS NULL THEN 'added'
                WHEN new_volume IS NULL THEN 'removed'
                ELSE 'changed' END AS change""",
        "old_close_price AS old_close",
        "new_close_price AS new_close",
        "old_volume",
        "new_volume",
    )


def _get_overlapping_bars(snapshots: DataFrame) -> DataFrame:
    """Return bars in the time range shared by each snapshot and its predecessor (``is_old``)."""
    previous_run_expr = "lag(run_date) OVER (PARTITION BY ticker ORDER BY run_date) AS previous_run_date"
    current_df = snapshots.selectExpr("ticker", "run_date", "bars AS newer")
    previous_df = snapshots.selectExpr(
        "ticker", "run_date AS previous_run_date", "bars AS older"
    )
    # Force sort-merge joins: Spark broadcasts by Parquet size, but bars are far larger in memory.
    return (
        snapshots.selectExpr("ticker", "run_date", previous_run_expr)
        .join(previous_df.hint("merge"), ["ticker", "previous_run_date"])
        .join(current_df.hint("merge"), ["ticker", "run_date"])
        .selectExpr(
            *_SNAPSHOT_PAIR_KEYS,
            "greatest(array_min(older.ts), array_min(newer.ts)) AS since",
            "least(array_max(older.ts), array_max(newer.ts)) AS until",
            "array_size(older) AS older_count",
            "concat(older, newer) AS bars",
        )
        .selectExpr("* EXCEPT (bars)", "posexplode(bars) AS (offset, bar)")
        .filter("bar.ts BETWEEN since AND until")
        .selectExpr(*_SNAPSHOT_PAIR_KEYS, "offset < older_count AS is_old", "bar.*")
    )


def reconcile_archive(payloads: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare the archive with each ticker's latest valid payload, on the days the payload covers.

    The two sides are unioned and aggregated in stages instead of joined, so duplicate bars cannot
    cause join fan-out.
    """
    latest_payloads = intake.get_latest_fetch(
        intake.filter_valid_payloads(intake.prepare_payloads(payloads)), per=["ticker"]
    )
    source_bars = materialize(intake.explode_bars(latest_payloads))
    archive_bars = bars.filter(
        is_on_days("ts", collect_distinct_dates(source_bars, "day"))
    )
    combined_bars = source_bars.selectExpr(*BAR.names, "true AS sent").union(
        archive_bars.selectExpr(*BAR.names, "false AS sent")
    )
    return by_ticker_day(combined_bars, _count_bar_matches)


def _count_bar_matches(stacked: DataFrame) -> DataFrame:
    per_bar = stacked.groupBy(*BAR.names, "day").agg(
        expr("any(sent) AS sent"), expr("any(NOT sent) AS stored")
    )
    per_timestamp = per_bar.groupBy(*TICKER_DAY, "ts").agg(
        expr("any(sent) AS sent"),
        expr("any(stored) AS stored"),
        expr("any(sent AND stored) AS equal"),
    )
    return (
        per_timestamp.groupBy(*TICKER_DAY)
        .agg(
            expr("count_if(sent) AS source_bars"),
            expr("count_if(equal) AS matched"),
            expr("count_if(sent AND stored AND NOT equal) AS differing"),
            expr("count_if(NOT stored) AS missing"),
            expr("count_if(NOT sent) AS extra"),
        )
        .filter("source_bars > 0")
    )
