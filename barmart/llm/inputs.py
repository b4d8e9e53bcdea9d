"""Readers for the corpus tables, each a ``NAME.parquet`` file or directory under one base path."""

from pyspark.sql import DataFrame, SparkSession

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    A Python task's intermediate arrays are tens of times as large as the batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Configure Arrow batching and read ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")
