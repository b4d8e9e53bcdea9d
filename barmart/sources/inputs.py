"""Readers for the input tables, stored as ``NAME.parquet`` files or directories under one root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barmart import schemas
from barmart.functions.times import start_of_day


def _read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw archive, which has one row per delivery of a one-minute bar."""
    return _read_table(spark, folder, "bars", schemas.BAR_DELIVERIES)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw price source responses, either unpartitioned or partitioned by ``run_date``.

    Files are parsed without a shuffle; lower ``spark.sql.files.maxPartitionBytes`` for more tasks.
    The table is repartitioned only if it has a single split, which would leave other cores idle.
    """
    payloads = _read_table(spark, folder, "payloads", schemas.PAYLOADS).select(
        *schemas.PAYLOADS.names
    )
    if payloads.rdd.getNumPartitions() > 1:
        return payloads
    return payloads.repartition(spark.sparkContext.defaultParallelism, "payload_id")


def read_core_history(
    spark: SparkSession, folder: str, name: str = "core_history"
) -> DataFrame:
    """Read a legacy loader's daily summaries, deriving the core layer's ``day`` and ``date``."""
    history = _read_table(spark, folder, name, schemas.CORE_HISTORY)
    return history.withColumnRenamed("trade_date", "day").withColumn(
        "date", start_of_day("day")
    )


def read_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lookup table that maps tickers to company names."""
    return _read_table(spark, folder, "companies", schemas.COMPANIES)


def read_company_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Read the name changes not yet applied to the company lookup table."""
    return _read_table(spark, folder, "company_renames", schemas.COMPANY_RENAMES)


def read_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tickers that users follow, one row per watchlist entry."""
    return _read_table(spark, folder, "watchlists", schemas.WATCHLISTS)


def read_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exchange calendar. It has at most one row per date, so it is safe to broadcast."""
    return _read_table(spark, folder, "trading_days", schemas.TRADING_DAYS)
