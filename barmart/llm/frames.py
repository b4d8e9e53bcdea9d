"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from barmart.operators.skew import salted_join
from barmart.runtime import default_settings, materialize, create_local_df

# In joins that shuffle full texts, keys with more rows than this are salted across tasks.
TEXTS_PER_SHARD = 256
# Maximum number of 64-bit keys to broadcast.
MAX_BROADCAST_KEYS = 500_000

ROW_KEY = ["id", "tag"]

_STAGE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and release its shuffle files."""
    with default_settings(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df)


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a string or binary column to bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def row_key_columns() -> dict[str, Column]:
    """Return the `ROW_KEY` columns, which identify documents even with null or duplicate ids."""
    doc_id = col("doc_id").cast("long")
    return {
        "id": coalesce(doc_id, lit(0)),
        "tag": xxhash64(doc_id, lit(0), to_utf8_bytes()),
    }


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input in a ``row`` struct to avoid name collisions, and add ``extra_columns``."""
    columns = [column.alias(name) for name, column in extra_columns.items()]
    return df.select(struct("*").alias("row"), *columns)


def unpack_rows(df: DataFrame, **extra_exprs: str) -> DataFrame:
    """Undo `pack_rows` and append named SQL expressions, replacing columns of the same name."""
    retained_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_exprs
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in retained_columns),
        *(expr(sql).alias(name) for name, sql in extra_exprs.items()),
    )


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Append every field of the struct ``fields`` as a column."""
    packed = pack_rows(df, fields=fields)
    field_names = packed.schema["fields"].dataType.names
    return unpack_rows(packed, **{name: f"fields.{name}" for name in field_names})


def filter_duplicate_keys(df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, with the key's ``count``."""
    duplicate_keys = stored(df.groupBy(key).count().filter("count > 1"))
    return salted_join(
        df,
        duplicate_keys,
        [key],
        [spread_by],
        "inner",
        TEXTS_PER_SHARD,
        duplicate_keys,
        "shuffle_hash",
    )


def split_by_key(
    df: DataFrame, counts: DataFrame, key: str, spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with and without a match in ``counts`` (a ``count`` per ``key``)."""
    keys = counts.select(key)
    join_types = ("left_semi", "left_anti")
    if keys.count() <= MAX_BROADCAST_KEYS:
        return tuple(df.join(broadcast(keys), key, how) for how in join_types)
    return tuple(
        salted_join(df, keys, [key], spread_by, how, counts=counts)
        for how in join_types
    )


def with_cumulative_offset(
    df: DataFrame, order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``value_column`` by the unique key ``order_by``.

    Each range partition is summed in its own task. Only one total per partition is collected.
    """
    partitioned = stored(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_totals = dict(
        sorted(partitioned.groupBy("_range").sum(value_column).collect())
    )
    partition_offsets = create_local_df(
        df.sparkSession,
        zip(
            partition_totals,
            accumulate(partition_totals.values(), initial=0),
            strict=False,
        ),
        StructType.fromDDL("_range int, _start long"),
    )
    running_sum = (
        f"sum({value_column}) OVER (PARTITION BY _range ORDER BY {', '.join(order_by)})"
    )
    return partitioned.join(broadcast(partition_offsets), "_range").selectExpr(
        *df.columns, f"_start + {running_sum} - {value_column} AS offset"
    )
