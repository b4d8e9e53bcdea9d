"""Price sources that fetch a ticker's intraday series over HTTP or replay recorded responses."""

import http.client
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barmart.operators.ordering import top_n_per_key
from barmart.operators.ticker_days import filter_by_tickers
from barmart.runtime import collect_distinct_dates, materialize
from barmart.schemas import STRING, schema

# One request per ticker, plus one retry if it returns no usable response.
MAX_ATTEMPTS = 2


class PriceSource(Protocol):
    """Interface for fetching responses to a DataFrame of requests."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add the response ``body`` to each request, or null if there is no response.

        Requests have ``ticker``, ``interval``, ``outputsize`` and ``attempt`` (1-based) columns.
        """


def http_get(url: str, timeout_seconds: float) -> str:
    """Fetch ``url`` and return the response body as text."""
    with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
        return response.read().decode("utf-8")


@dataclass(frozen=True)
class HttpPriceSource:
    """Live price source, called from ``connections`` tasks that share its rate limit.

    The access key is passed only through the task closure, so it never appears in query plans,
    columns or error messages.
    """

    endpoint: str
    access_key: str = field(repr=False)
    calls_per_minute: float = 60
    connections: int = 4
    timeout_seconds: float = 30
    transport: Callable[[str, float], str] = http_get

    def answer(self, requests: DataFrame) -> DataFrame:
        """See `PriceSource.answer`. Materialize the result, as every action calls the API again."""

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            interval_seconds = 60 * self.connections / self.calls_per_minute
            for batch in batches:
                for index, request in enumerate(batch.to_pylist()):
                    next_call_at = time.monotonic() + interval_seconds
                    body = pa.array([self._get(request)], pa.string())
                    yield batch.slice(index, 1).append_column("body", body)
                    time.sleep(max(0.0, next_call_at - time.monotonic()))

        partitioned_requests = requests.repartition(self.connections, "ticker")
        return partitioned_requests.mapInArrow(
            fetch_partition, schema(requests.schema, body=STRING)
        )

    def _get(self, request: dict) -> str | None:
        # The query parameters that the source's intraday endpoint expects.
        query_params = {
            "function": "TIME_SERIES_INTRADAY",
            "symbol": request["ticker"],
            "interval": request["interval"],
            "outputsize": request["outputsize"],
            "apikey": self.access_key,
        }
        url = f"{self.endpoint}?{urllib.parse.urlencode(query_params)}"
        try:
            return self.transport(url, self.timeout_seconds)
        except (OSError, ValueError, http.client.HTTPException):
            # These errors can leak the access key in the URL. Report the ticker as not fetched.
            return None


@dataclass(frozen=True)
class RecordedPriceSource:
    """Replays the ``payloads`` of ``run_date``: a ticker's nth attempt gets its nth response.

    It needs no network access, so it is useful for dry runs and reproducing failed nightly runs.
    """

    payloads: DataFrame
    run_date: date

    @classmethod
    def latest_run(cls, payloads: DataFrame) -> "RecordedPriceSource":
        """Replay the latest run, or an empty run dated today if none was recorded."""
        return cls(
            payloads,
            max(collect_distinct_dates(payloads, "run_date"), default=date.today()),
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """See `PriceSource.answer`. Only response bodies for the requested tickers are shuffled."""
        tickers = requests.select("ticker")
        min_ticker, max_ticker = tickers.selectExpr(
            "min(ticker)", "max(ticker)"
        ).first()
        responses_in_range = self._responses.filter(
            col("ticker").between(min_ticker, max_ticker)
        )
        return requests.join(
            filter_by_tickers(responses_in_range, tickers),
            ["ticker", "attempt"],
            "left",
        )

    @cached_property
    def _responses(self) -> DataFrame:
        """Responses numbered by attempt, materialized once in ticker order for data skipping."""
        run_payloads = self.payloads.filter(col("run_date") == self.run_date)
        ranked_payloads = top_n_per_key(
            run_payloads, ["ticker"], "payload_id", MAX_ATTEMPTS, "attempt"
        )
        responses = ranked_payloads.select("ticker", "attempt", "body")
        return materialize(
            responses.repartitionByRange("ticker").sortWithinPartitions("ticker")
        )
