"""Ingestion of each watched ticker's time series into the landing area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from barmart.functions.keys import surrogate_key
from barmart.operators.payloads import with_series
from barmart.schemas import INT, LONG, PAYLOADS, schema
from barmart.sources.price_feed import MAX_ATTEMPTS, PriceSource
from barmart.sources.tables import Table, overwrite_table

# The finest interval and the largest output size that the source supports.
INTERVAL = "1min"
OUTPUT_SIZE = "full"


class LandingArea:
    """Raw responses partitioned by run date, read as ``payloads`` by batch and streaming loads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        payload_schema = schema(PAYLOADS, attempt=INT, entries=LONG, body_bytes=LONG)
        self.payloads = Table(
            spark, f"{folder}/payloads.parquet", payload_schema, ["run_date"]
        )

    def landed(self, run_date: date) -> DataFrame:
        """Read the responses for ``run_date`` without listing files in other partitions."""
        return self.payloads.read([run_date])

    def fetch(self, source: PriceSource, calls: DataFrame, run_date: date) -> None:
        """Make ``calls`` (``ticker``, ``attempt``) and append raw responses that contain a series.

        Fetching and writing run in the same task, so task retries do not write duplicates.
        """
        request_params = {"interval": lit(INTERVAL), "outputsize": lit(OUTPUT_SIZE)}
        requests = calls.withColumns(request_params)
        valid_responses = with_series(source.answer(requests)).filter(
            "cardinality(series) > 0"
        )
        # The payload ID is unique across tickers and runs, and increases with each attempt.
        run_key = surrogate_key(f"concat('{run_date.isoformat()}', ticker)")
        metadata_columns = {
            "payload_id": run_key * MAX_ATTEMPTS + col("attempt"),
            "run_date": lit(run_date),
            "entries": expr("bigint(cardinality(series))"),
            "body_bytes": expr("bigint(octet_length(body))"),
        }
        self.payloads.append(valid_responses.withColumns(metadata_columns))

    def report(self, tickers: DataFrame, run_date: date) -> DataFrame:
        """Write and return each ticker's fetch status for a completed run."""
        fetch_status = tickers.join(self.landed(run_date), "ticker", "left").selectExpr(
            "ticker",
            f"DATE '{run_date.isoformat()}' AS run_date",
            f"coalesce(attempt, {MAX_ATTEMPTS}) AS attempts",
            "attempt IS NOT NULL AS fetched",
            "entries",
            "body_bytes",
        )
        return overwrite_table(
            fetch_status, f"{self.folder}/reports/fetch/{run_date.isoformat()}"
        )


def fetch_snapshots(
    landing: LandingArea, source: PriceSource, tickers: DataFrame, run_date: date
) -> DataFrame:
    """Fetch the distinct ``tickers``, with one retry, and return the run's report.

    Tickers already landed for ``run_date`` are skipped, even after a restart.
    """
    for attempt in range(1, MAX_ATTEMPTS + 1):
        pending = tickers.join(landing.landed(run_date), "ticker", "left_anti")
        landing.fetch(source, pending.withColumn("attempt", lit(attempt)), run_date)
    return landing.report(tickers, run_date)
