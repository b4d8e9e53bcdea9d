"""Continuous, rate-limited polling of the price source."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.streaming import StreamingQuery

from barmart.operators.ordering import with_global_row_number
from barmart.operators.watchlists import get_watched_tickers
from barmart.plans.fetch import LandingArea
from barmart.runtime import cached, materialized
from barmart.schemas import DATE, INT, LONG, STRING, schema
from barmart.sources.folders import Folder
from barmart.sources.price_feed import MAX_ATTEMPTS, PriceSource
from barmart.sources.tables import Table

_CALLS = schema(tick=LONG, ticker=STRING, attempt=INT)


@dataclass(frozen=True)
class Poller:
    """Fetches every watched ticker once per day, making at most ``quota`` calls per tick.

    A tick is one micro-batch. All pending tickers are queued at once, least recently requested
    first, and each tick reads only its slice. Tickers still queued at the end of a day take
    priority the next day. ``watchlists`` is called whenever the queue is empty, and ``today`` on
    every tick, so changes to either are picked up without a restart.
    """

    landing: LandingArea
    source: PriceSource
    watchlists: Callable[[], DataFrame]
    quota: int
    today: Callable[[], date] = date.today

    @property
    def _root(self) -> Folder:
        return Folder(self.landing.payloads.spark, self.landing.folder)

    @property
    def calls(self) -> Table:
        """The call log, which records the ``tick`` of each call."""
        log_dir = self._root / "calls"
        return Table(
            log_dir.spark,
            log_dir.path,
            schema(_CALLS, run_date=DATE),
            partition_by=["run_date"],
        )

    def due(self, run_date: date) -> DataFrame:
        """Return the watched tickers that have no landed payload and have an ``attempt`` left.

        ``last_tick`` is the tick of the ticker's latest call on any day, or null if there is none.
        """
        attempts = self.calls.read([run_date]).groupBy("ticker")
        attempts = attempts.agg(expr("count(*) AS tries"), expr("max(tick) AS latest"))
        return (
            get_watched_tickers(self.watchlists())
            .join(self.landing.landed(run_date), "ticker", "left_anti")
            .join(attempts, "ticker", "left")
            .join(self._last_ticks_before(run_date), "ticker", "left")
            .selectExpr(
                "ticker",
                "int(coalesce(tries, 0) + 1) AS attempt",
                "coalesce(latest, last_tick) AS last_tick",
            )
            .filter(f"attempt <= {MAX_ATTEMPTS}")
        )

    def poll(self, tick: int) -> bool:
        """Make the calls scheduled for ``tick`` and return whether there were any.

        Calls are logged before they are made. A tick that is retried after a failure repeats only
        the logged calls whose payloads have not landed.
        """
        run_date = self.today()
        if self._calls_of(tick, run_date).isEmpty():
            if self._queued(tick, run_date).isEmpty() and not self._enqueue(
                tick, run_date
            ):
                return False
            self.calls.append(
                self._queued(tick, run_date).withColumn("run_date", lit(run_date))
            )
        # The quota bounds the size of both broadcasts, regardless of how many tickers have landed.
        logged = self._calls_of(tick, run_date)
        landed = self.landing.landed(run_date).join(broadcast(logged), "ticker", "semi")
        with materialized(
            logged.join(broadcast(landed), "ticker", "left_anti")
        ) as pending_calls:
            if not pending_calls.isEmpty():
                self.landing.fetch(self.source, pending_calls, run_date)
        return True

    def start(self, interval: str | None = "1 minute") -> StreamingQuery:
        """Poll once per ``interval`` until stopped, or just once if it is None."""
        return self._start_clock(interval, self.poll)

    def drain(self) -> None:
        """Poll without throttling until nothing is pending. Only suitable for a recorded source."""
        idle = Event()

        def poll_until_idle(tick: int) -> None:
            if not (idle.is_set() or self.poll(tick)):
                idle.set()

        query = self._start_clock("0 seconds", poll_until_idle)
        try:
            while not (idle.is_set() or query.awaitTermination(timeout=0.1)):
                pass
        finally:
            query.stop()

    def _start_clock(self, interval: str | None, on_tick: Callable) -> StreamingQuery:
        reader = self._root.spark.readStream.format("rate-micro-batch")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            reader.load(rowsPerBatch=1, numPartitions=1, advanceMillisPerBatch=0)
            .writeStream.trigger(**trigger)
            .option("checkpointLocation", f"{self.landing.folder}/checkpoints/poller")
            .foreachBatch(lambda _, tick: on_tick(tick))
            .start()
        )

    def _calls_of(self, tick: int, run_date: date) -> DataFrame:
        return (
            self.calls.read([run_date])
            .filter(f"tick = {tick}")
            .select("ticker", "attempt")
        )

    def _queues(self, run_date: date) -> Folder:
        # Include the quota in the path so that a queue built for another quota is never reused.
        return self._root / f"queues/{run_date.isoformat()}_by_{self.quota}"

    def _queued(self, tick: int, run_date: date) -> DataFrame:
        """Return the calls scheduled for ``tick`` in the day's latest queue."""
        queues_dir = self._queues(run_date)
        latest_dir = queues_dir / max(
            filter(str.isdigit, queues_dir.names()), key=int, default="none"
        )
        return (
            Table(latest_dir.spark, latest_dir.path, _CALLS)
            .read()
            .filter(f"tick = {tick}")
        )

    def _enqueue(self, tick: int, run_date: date) -> bool:
        """Schedule all pending tickers, starting at ``tick``, and return whether there were any."""
        with cached(self.due(run_date)) as pending_tickers:
            if pending_tickers.isEmpty():
                return False
            queue = with_global_row_number(
                pending_tickers, ["last_tick", "ticker"], "place"
            )
        tick_expr = f"{tick} + (place - 1) DIV {self.quota} AS tick"
        with self._queues(run_date).staged(str(tick)) as staging_dir:
            queue.selectExpr(tick_expr, "ticker", "attempt").write.parquet(
                staging_dir.path
            )
        return True

    def _last_ticks_before(self, run_date: date) -> DataFrame:
        """Return each ticker's ``last_tick`` before ``run_date``, merging each day's log only once."""
        state_dir = self._root / "last_calls"
        markers_dir = self._root / "last_calls.days"
        table = Table(
            state_dir.spark, state_dir.path, schema(ticker=STRING, last_tick=LONG)
        )
        processed_days = set(markers_dir.names())
        for day in self.calls.dates():
            if day < run_date and day.isoformat() not in processed_days:
                calls_by_ticker = self.calls.read([day]).groupBy("ticker")
                table.upsert(
                    calls_by_ticker.agg(expr("max(tick) AS last_tick")), ["ticker"]
                )
                markers_dir.mark(day.isoformat())
        return table.read()
