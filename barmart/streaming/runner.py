"""Helpers for reading file streams, running streaming jobs and replaying archived data."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from barmart.functions.times import to_day
from barmart.sources.arrivals import batch_by_arrival_date
from barmart.sources.folders import Folder
from barmart.sources.warehouse import Warehouse

_DELIVERY_PREFIX = "through-"


def get_checkpoint_location(warehouse: Warehouse, job_name: str) -> Folder:
    """Return the checkpoint folder of a streaming job."""
    return Folder(warehouse.spark, f"{warehouse.root}/checkpoints/{job_name}")


@dataclass(frozen=True)
class Inbox:
    """A streaming source backed by a folder of incoming Parquet files.

    With an ``interval`` such as "1 minute", a job polls the folder until it is stopped. Without
    one, it processes the available files and terminates.
    """

    path: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the folder as a streaming DataFrame, oldest file first."""
        reader = spark.readStream.schema(schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path)

    def writer(
        self, df: DataFrame, warehouse: Warehouse, job_name: str
    ) -> DataStreamWriter:
        """Return a stream writer for ``df`` that resumes from the job's checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = get_checkpoint_location(warehouse, job_name).path
        return df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint
        )


StreamJob = Callable[[Inbox, Warehouse], StreamingQuery]


def run_jobs(inbox: Inbox, warehouse: Warehouse, jobs: Sequence[StreamJob]) -> None:
    """Run ``jobs`` concurrently until all terminate. If one fails, the others are stopped."""
    with ExitStack() as cleanup:
        active_queries = []
        for start_job in jobs:
            active_queries.append(start_job(inbox, warehouse))
            cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]


def replay_archive(
    archive: DataFrame,
    arrival_col: str,
    warehouse: Warehouse,
    inbox_name: str,
    jobs: Sequence[StreamJob],
    num_batches: int = 3,
) -> None:
    """Replay a full archive through streaming ``jobs``, to backfill their tables or to test them.

    Rows are written unchanged to the warehouse inbox ``inbox_name``, in batches ordered by
    ``arrival_col``. The jobs stop after each batch and resume from their checkpoints. Each batch is
    committed atomically and named after its last arrival date, so a rerun finishes any interrupted
    processing and writes only later dates.
    """
    folder = Folder(warehouse.spark, f"{warehouse.root}/inbox/{inbox_name}")
    inbox = Inbox(f"{folder.path}/{_DELIVERY_PREFIX}*")
    existing_batches = [
        entry for entry in folder.names() if entry.startswith(_DELIVERY_PREFIX)
    ]
    if existing_batches:
        run_jobs(inbox, warehouse, jobs)
        last_day = date.fromisoformat(
            existing_batches[-1].removeprefix(_DELIVERY_PREFIX)
        )
        archive = archive.filter(to_day(arrival_col) > last_day)
    num_remaining = max(num_batches - len(existing_batches), 1)
    for last_day, batch_df in batch_by_arrival_date(
        archive, arrival_col, num_remaining
    ).items():
        with folder.staged(f"{_DELIVERY_PREFIX}{last_day.isoformat()}") as staging_dir:
            batch_df.write.parquet(staging_dir.path)
        run_jobs(inbox, warehouse, jobs)
