"""Warehouse layers, their supporting tables and the run ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barmart import schemas
from barmart.functions.times import to_day, is_on_days
from barmart.operators.companies import refresh_company_names
from barmart.operators.mart import (
    build_mart,
    check_ticker_keys,
    get_latest_days,
    with_ticker_key,
)
from barmart.runtime import cached, collect_distinct_dates
from barmart.schemas import DATE, STRING, TICKER_DAY, schema
from barmart.sources.folders import Folder
from barmart.sources.tables import Table, overwrite_table

_KEYED_MART = "keyed_mart"


class RunLedger:
    """Tracks load progress, using one marker file per event so that updates are atomic.

    Every full load starts a new generation, in which no earlier run counts as completed.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._generations = folder / "generations"

    def begin_full_load(self, run_date: date) -> None:
        """Start a new generation. Must be called before the load writes to any layer."""
        self._generations.mark(
            f"{len(self._generations.names()) + 1:06d}_{run_date.isoformat()}"
        )

    def complete(self, run_date: date) -> None:
        """Mark a run as completed, meaning that all its layers have been written."""
        self._completions().mark(run_date.isoformat())

    def completed(self) -> list[date]:
        """Return the completed run dates of the current generation, oldest first."""
        return [date.fromisoformat(name) for name in self._completions().names()]

    def interrupted_full_load(self) -> date | None:
        """Return the run date of the latest full load if it has not completed, otherwise None."""
        for name in self._generations.names()[-1:]:
            if (
                run_date := date.fromisoformat(name.partition("_")[2])
            ) not in self.completed():
                return run_date
        return None

    def _completions(self) -> Folder:
        return self._folder / "_".join(["completed", *self._generations.names()[-1:]])


class Warehouse:
    """The warehouse tables stored under one root folder.

    ``raw`` holds minute bars, ``core`` a summary per ticker and day, and ``mart`` each ticker's
    latest day. Only core accumulates history; every load overwrites the other two. Streaming jobs
    store all ingested bars, deduplicated, in ``archive``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = self.table(
            "raw", schema(schemas.BAR, day=DATE), partition_by=["day"]
        )
        self.core = self.daily_table("core", schemas.CORE)
        self.archive = self.daily_table("archive", schemas.BAR)
        self.companies = self.table("companies", schemas.COMPANIES)
        self.rejected_payloads = self.table(
            "quarantine/payloads",
            schema(schemas.PAYLOADS, reason=STRING),
            partition_by=["run_date"],
            cluster_by=["ticker"],
        )
        self.rejected_bars = self.table(
            "quarantine/bars", schema(schemas.BAR_DELIVERIES, reason=STRING)
        )
        self.unknown_tickers = self.table(
            "quarantine/tickers", schema(ticker=STRING, reason=STRING)
        )
        self.ledger = RunLedger(Folder(spark, f"{self.root}/runs"))
        self._options = Folder(spark, f"{self.root}/options")

    @property
    def mart(self) -> Table:
        """The table of each ticker's latest day. Includes ``ticker_key`` after `use_ticker_keys`."""
        is_keyed = _KEYED_MART in self._options.names()
        return self.table("mart", schemas.KEYED_MART if is_keyed else schemas.MART)

    def table(self, name: str, table_schema: StructType, **layout: list[str]) -> Table:
        """Return the table ``name`` under the warehouse root."""
        return Table(self.spark, f"{self.root}/{name}", table_schema, **layout)

    def daily_table(self, name: str, table_schema: StructType) -> Table:
        """Return a table partitioned by an added ``day`` column and sorted by ticker."""
        sort_cols = [
            column for column in ("ticker", "ts") if column in table_schema.names
        ]
        return self.table(
            name,
            schema(table_schema, day=DATE),
            partition_by=["day"],
            cluster_by=sort_cols,
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a job's report and read it back, so later layer changes cannot affect it."""
        return overwrite_table(df, f"{self.root}/reports/{name}")

    def quarantine(
        self, rejected: DataFrame, run_dates: list[date] | None = None
    ) -> None:
        """Append rejected payloads to the shared quarantine table, skipping existing ids."""
        self.rejected_payloads.append_unseen(rejected, ["payload_id"], run_dates)

    def use_ticker_keys(self) -> None:
        """Add a surrogate key to the mart and enable it for all later jobs."""
        current_mart = self.mart
        if "ticker_key" not in current_mart.schema.names:
            current_mart.recover()
            if current_mart.exists():
                self.table("mart", schemas.KEYED_MART).rewrite(
                    with_ticker_key(current_mart.read())
                )
            self._options.mark(_KEYED_MART)

    def has_names(self, companies: DataFrame) -> bool:
        """Return whether the stored company lookup table equals ``companies``."""
        counts = (
            self.companies.read()
            .unionByName(companies)
            .groupBy("ticker", "company")
            .count()
        )
        return self.companies.exists() and counts.filter("count = 1").isEmpty()

    def use_names(self, companies: DataFrame) -> None:
        """Overwrite the lookup table with ``companies``, unless it is just a read of that table."""
        if not companies.sameSemantics(self.companies.read()):
            self.companies.replace(companies)

    def labelled_core(self) -> DataFrame:
        """Return the full core history with the current company names from the lookup table.

        Joining on read avoids rewriting history when a company is renamed.
        """
        return refresh_company_names(self.core.read(), self.companies.read())

    def replace_mart(self, df: DataFrame, from_itself: bool = False) -> None:
        """Overwrite the mart with ``df``, first checking any surrogate keys for collisions."""
        mart, keyed_df = self.mart, with_ticker_key(df)
        write = mart.rewrite if from_itself else mart.replace
        if "ticker_key" not in mart.schema.names:
            write(df)
            return
        with cached(keyed_df):
            check_ticker_keys(keyed_df)
            write(keyed_df)

    def labelled_mart(self, core_df: DataFrame) -> DataFrame:
        """Build mart rows from ``core_df`` with the current company names."""
        return refresh_company_names(build_mart(core_df), self.companies.read())

    def rebuild_mart(self) -> None:
        """Rebuild the mart from the core table.

        Only the ticker column is scanned in full; other columns are read for the latest days only.
        """
        self.core.recover()
        with cached(get_latest_days(self.core.read())) as latest_days:
            self.replace_mart(self.labelled_mart(self._core_rows(latest_days)))

    def refresh_mart(self) -> None:
        """Rebuild the mart, if it exists, after a change to core or to the company names."""
        if self.mart.exists() and self.core.exists():
            self.rebuild_mart()

    def advance_mart(self, days: list[date], all_new: bool = False) -> None:
        """Incrementally update the mart, assuming that only ``days`` have changed in core.

        Other partitions are read only if a row in the mart has been deleted from core. Set
        ``all_new`` to skip that check when none of the days existed in core before.
        """
        self.mart.recover()
        existing = self.mart.read().withColumn("day", to_day("date"))
        changed = self.core.read(days)
        candidates = changed.unionByName(
            existing.filter(~is_on_days("day", days)), True
        )
        deleted = existing.filter(is_on_days("day", days)).join(
            changed, TICKER_DAY, "left_anti"
        )
        if all_new or deleted.isEmpty():
            self.replace_mart(self.labelled_mart(candidates), from_itself=True)
            return
        with cached(
            get_latest_days(self.core.read()).join(deleted, "ticker", "semi")
        ) as latest_days:
            candidates = candidates.unionByName(self._core_rows(latest_days))
            self.replace_mart(self.labelled_mart(candidates), from_itself=True)

    def _core_rows(self, ticker_days: DataFrame) -> DataFrame:
        return self.core.read(collect_distinct_dates(ticker_days, "day")).join(
            ticker_days, TICKER_DAY, "semi"
        )
