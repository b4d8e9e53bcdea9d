"""Fault injection for node failures: interrupted writes, lost shuffle output, unreadable files."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from barmart.sources.tables import Table
from tests.compare import session_settings

# Use more tasks than cores so a stage has both completed and pending tasks when the failure occurs.
_MANY_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def stopping_at(table_name: str, after_clearing: bool = False) -> Iterator[None]:
    """Inject a failure at the first write to ``table_name`` and assert that the block raises.

    With ``after_clearing``, simulate the worst case: the target partitions have been cleared,
    but the replacement data has not been written yet.
    """
    original_write = Table._write

    def failing_write(table, df, *args, **options):
        if not table.path.endswith(f"/{table_name}"):
            return original_write(table, df, *args, **options)
        if after_clearing and table.partition_by:
            table._clear(table._dates_of(df))
        elif after_clearing:
            original_write(table, df.limit(0), "overwrite")
        raise OSError("simulated stop")

    with mock.patch.object(Table, "_write", failing_write):
        with pytest.raises(Exception, match="simulated stop"):
            yield


@contextmanager
def losing_shuffle_output(spark: SparkSession, every: int = 3) -> Iterator[None]:
    """Simulate losing the worker and its shuffle files midway through one in ``every`` jobs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event, affected_jobs = Event(), set()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.005):
            target_jobs = {
                job_id for job_id in tracker.getActiveJobsIds() if job_id % every == 0
            } - affected_jobs
            stages = map(
                tracker.getStageInfo, tracker.getActiveStageIds() if target_jobs else ()
            )
            if any(stage and stage.numCompletedTasks for stage in stages):
                context.dagScheduler().workerRemoved("worker", host, "simulated loss")
                affected_jobs.update(target_jobs)

    with session_settings(spark, _MANY_TASKS_CONF), ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    injection_future.result()
    assert affected_jobs


@contextmanager
def unreadable(folder: str) -> Iterator[None]:
    """Temporarily corrupt the Parquet files under ``folder`` so that any read fails."""
    original_contents = {
        path: path.read_bytes() for path in Path(folder).rglob("*.parquet")
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"deliberately corrupted for the test")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
