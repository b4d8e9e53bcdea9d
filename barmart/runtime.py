"""Spark session setup, shared scratch storage, and caching of intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmart.sources.folders import Folder

# A stage's sorts and aggregations together use up to 1 KB of memory per bar.
ROWS_PER_TASK = 250_000
# Tasks that only count or repartition use far less memory, so their row limit is scaled by this.
LIGHT_WORK_FACTOR = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. They also run unchanged in a user-supplied session."""
    builder = (
        SparkSession.builder.appName("barmart")
        .config("spark.ui.enabled", "false")
        # Recording the Python call site of every column expression doubles planning time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use for small but compute-intensive data."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses all cores and caps tasks at about `ROWS_PER_TASK` rows.

    The session's partition count does not scale with the data, and adaptive query execution
    coalesces partitions by compressed size, which is a poor estimate of their in-memory size.
    """
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def fits_one_task(rows: int | Column) -> bool | Column:
    """Return whether the row count fits in one task, making any partition count safe."""
    return rows <= ROWS_PER_TASK


def measure_task_row_counts(rows: DataFrame) -> tuple[int, int]:
    """Return the total row count and the maximum per task under the current session settings."""
    partition_counts = rows.groupBy(spark_partition_id()).count()
    return tuple(
        partition_counts.selectExpr(
            "ifnull(sum(count), 0)", "ifnull(max(count), 0)"
        ).first()
    )


def shuffle_buffers_in_memory(spark: SparkSession, width: int) -> bool:
    """Return whether a shuffle write to ``width`` partitions buffers a task's rows in memory."""
    return width > int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def sized_shuffle(rows: DataFrame, row_count: int, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, sizing the shuffle for about ``row_count`` rows.

    Uses the session's partition count if the rows fit in one task.
    """
    if fits_one_task(row_count):
        return rows.repartition(*keys)
    return rows.repartition(
        estimate_num_partitions(rows.sparkSession, row_count), *keys
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def sized_tasks(spark: SparkSession, shuffled: int, scanned: int = 0) -> Iterator[None]:
    """Temporarily size shuffle and scan partitions for row counts too large for one task.

    An aggregation's shuffle partition count can only be set through the session config, which is
    restored on exit. Threads that run jobs concurrently each need their own session.
    """
    settings = {}
    if not fits_one_task(shuffled):
        settings["spark.sql.shuffle.partitions"] = str(
            estimate_num_partitions(spark, shuffled)
        )
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    if not fits_one_task(scanned):
        settings["spark.sql.files.minPartitionNum"] = str(
            estimate_num_partitions(spark, scanned)
        )
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition discovery parallelism so each task lists multiple directories."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_settings(
        spark, {config_key: str(2 * spark.sparkContext.defaultParallelism)}
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which all executors share.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="barmart-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen``, or a new scratch directory for callers that only need the result rows."""
    return chosen or new_scratch_dir(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a shared scratch table and read them back to truncate their lineage."""
    return _written(rows, new_scratch_dir(rows.sparkSession, "stage"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the block exits successfully."""
    spark = rows.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).work_area() as work_dir:
        yield _written(rows, work_dir.path)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve partitioning and the row order within each partition."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Blocks lost to an executor failure are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_distinct_dates(rows: DataFrame, date_col: str) -> list[date]:
    """Collect the distinct non-null values of a date column, in sorted order.

    The result size is bounded by the date range rather than the row count.
    """
    date_rows = rows.select(date_col).distinct().collect()
    return sorted(value for (value,) in date_rows if value is not None)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame through Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
