"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from barmart.runtime import get_shuffle_partitions

# Maximum number of keys to salt, which bounds the broadcast hot-key list. Any other key holds
# under a thousandth of the rows and is joined without salting.
MAX_HOT_KEYS = 1000
# More shards per shuffle partition would replicate matching rows without improving task balance.
_SHARDS_PER_PARTITION = 4


def salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_shard: int = 100_000,
    counts: DataFrame | None = None,
    strategy: str | None = None,
    width: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``many`` to reduce skew.

    Hot-key rows are sharded by a hash of ``spread_by``, and matching rows in ``few`` are replicated
    to each shard. Lower ``rows_per_shard`` if the join greatly increases row width or count. Pass
    ``counts`` to avoid a scan if the per-key ``count`` of ``many`` is already available.
    ``strategy`` is a join hint for ``few``; ``width`` is the minimum number of shuffle partitions.
    """
    keys = list(keys)
    if counts is None:
        counts = many.groupBy(*keys).count()
    max_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(many.sparkSession)
    hot_keys = broadcast(
        counts.selectExpr(
            *keys, f"least(ceil(count / {rows_per_shard}), {max_shards}) AS _shards"
        )
        .filter("_shards > 1")
        .orderBy(desc("_shards"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    salt_sql = f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_shards, 1)) AS _shard"
    explode_salts_sql = "explode(sequence(0L, coalesce(_shards, 1) - 1)) AS _shard"
    left = many.join(hot_keys, keys, "left").selectExpr(*many.columns, salt_sql)
    right = few.join(hot_keys, keys, "left").selectExpr(*few.columns, explode_salts_sql)
    if width:
        right = right.repartition(width, *keys, "_shard")
    if strategy:
        right = right.hint(strategy)
    return left.join(right, [*keys, "_shard"], how).drop("_shard")


def tile_groups(
    df: DataFrame, group_cols: Sequence[str], member_col: str, block_size: int
) -> DataFrame:
    """Split the pairwise comparisons within each group into tiles of bounded size.

    A group's members are hashed into blocks of about ``block_size``. Each row is assigned a
    ``block`` and replicated for every ``other_block`` in its group, so any two members are compared
    in exactly one pair of blocks. A small group forms a single block and is not replicated.
    """
    large_groups = (
        df.groupBy(*group_cols)
        .agg(expr(f"ceil(count(*) / {block_size}) AS _blocks"))
        .filter("_blocks > 1")
    )
    return df.join(large_groups, list(group_cols), "left").selectExpr(
        *df.columns,
        f"pmod(xxhash64({member_col}), coalesce(_blocks, 1)) AS block",
        "explode(sequence(0L, coalesce(_blocks, 1) - 1)) AS other_block",
    )
