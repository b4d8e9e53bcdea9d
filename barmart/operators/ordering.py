"""Rank and number rows without shuffling an entire table or hot key to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barmart.runtime import checkpoint
from barmart.schemas import TICKER_DAY

# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
_OFFSET_BITS = 33


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key by the SQL ordering ``order_by``, ranked in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows
    for a hot key.
    """
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key by the SQL ordering ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_cols``, which must form a unique key.

    Rows are range-partitioned, sorted and checkpointed. A row's number is its offset within its
    partition plus the sizes of all preceding partitions. The result remains sorted.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .selectExpr(
            "spark_partition_id() AS _part",
            f"monotonically_increasing_id() & {2**_OFFSET_BITS - 1} AS {output_col}",
            "*",
        )
    )
    row_counts = dict(sorted_df.groupBy("_part").count().collect())
    offsets = accumulate(
        (row_counts.get(part, 0) for part in range(max(row_counts, default=0))),
        initial=1,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    return sorted_df.withColumn(output_col, expr(f"{offset_sql} + {output_col}")).drop(
        "_part"
    )


def with_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    count_col: str,
) -> DataFrame:
    """Like `with_global_row_number`, but restart per key and add its row count as ``count_col``.

    Intended for a few keys with very many rows each, since one row per key is broadcast.
    """
    numbered = with_global_row_number(df, [*keys, *order_cols], output_col)
    key_offsets = numbered.groupBy(*keys).agg(
        expr(f"min({output_col}) - 1 AS _offset"), expr(f"count(*) AS {count_col}")
    )
    joined = numbered.join(broadcast(key_offsets), list(keys))
    return joined.withColumn(output_col, expr(f"{output_col} - _offset")).drop(
        "_offset"
    )


def with_adjacent_rows(df: DataFrame, *value_cols: str) -> DataFrame:
    """Add a row number and lag/lead values per ticker, ordered by ``day`` and ``ts``.

    Adds a 1-based ``position`` and the structs ``previous`` and ``following``, which hold the
    adjacent rows' ``ts`` and ``value_cols``. Timestamps must be unique within a ticker. To scale to
    long histories, each day is sorted separately and only one row per day is sorted across days.
    """
    day_window = "(PARTITION BY ticker, day ORDER BY ts)"
    ticker_window = "(PARTITION BY ticker ORDER BY day)"
    # Spark infers this filter on only one join side. Making it explicit lets both reuse one shuffle.
    dated = df.filter("day IS NOT NULL")
    packed = dated.selectExpr("*", f"struct({', '.join(['ts', *value_cols])}) AS _row")
    day_boundaries = (
        packed.groupBy(*TICKER_DAY)
        .agg(
            expr("count(*) AS size"),
            expr("min(_row) AS head"),
            expr("max(_row) AS tail"),
        )
        .selectExpr(
            *TICKER_DAY,
            f"sum(size) OVER {ticker_window} - size AS _offset",
            f"lag(tail) OVER {ticker_window} AS _before",
            f"lead(head) OVER {ticker_window} AS _after",
        )
    )
    return packed.join(day_boundaries, TICKER_DAY).selectExpr(
        *df.columns,
        f"_offset + row_number() OVER {day_window} AS position",
        f"coalesce(lag(_row) OVER {day_window}, _before) AS previous",
        f"coalesce(lead(_row) OVER {day_window}, _after) AS following",
    )
