"""Market-wide similarity search on daily returns using locality-sensitive hashing (LSH).

Vectors are bucketed by the signs of random projections (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", STOC 2002). Exact cosine similarity is computed within each
task, only for tickers that share a bucket, so candidate pairs are never shuffled and there are no
false positives.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barmart.analytics.series import compute_daily_returns, build_nonzero_return_vectors
from barmart.functions.vectors import to_arrays, to_matrix
from barmart.operators.skew import tile_groups
from barmart.runtime import collect_distinct_dates, materialize, get_shuffle_partitions

_BUCKET_SIZE = 128
_MIN_BITS = 3


class Banding(NamedTuple):
    """LSH banding parameters: each vector hashes to one ``bits``-bit bucket ID per band."""

    bands: int
    bits: int

    @classmethod
    def for_search(
        cls, num_vectors: int, threshold: float, miss_rate: float
    ) -> "Banding":
        """Choose enough bits to keep buckets small and enough bands to meet ``miss_rate``."""
        bits = max(_MIN_BITS, math.ceil(math.log2(max(num_vectors, 1) / _BUCKET_SIZE)))
        collision_probability = (1 - math.acos(threshold) / math.pi) ** bits
        if collision_probability == 1:
            return cls(1, bits)
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-collision_probability)), bits
        )


def find_similar_tickers(
    core_df: DataFrame, threshold: float = 0.9, min_returns: int = 30
) -> DataFrame:
    """Find ticker pairs whose returns have a cosine ``similarity`` of at least ``threshold``."""
    dates = collect_distinct_dates(core_df, "day")
    vectors = materialize(
        build_nonzero_return_vectors(compute_daily_returns(core_df), dates, min_returns)
    )
    return find_similar_vectors(vectors, len(dates), threshold)


def find_similar_vectors(
    vectors: DataFrame,
    dimensions: int,
    threshold: float,
    miss_rate: float = 0.005,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find pairs of (``ticker``, ``returns``) rows with cosine similarity >= ``threshold``.

    ``miss_rate`` is the false negative rate at the threshold; it is lower for more similar pairs.
    Skewed buckets are split into tiles of about ``block_size`` by ``block_size`` comparisons
    rather than truncated.
    """
    bands, bits = Banding.for_search(vectors.count(), threshold, miss_rate)

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (dimensions, bands * bits)
        )
        for batch in batches:
            signs = to_matrix(batch["returns"]) @ hyperplanes > 0
            buckets = signs.reshape(-1, bands, bits) @ (
                1 << np.arange(bits, dtype=np.int64)
            )
            yield batch.append_column("buckets", to_arrays(buckets))

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        return _find_similar_pairs_in_tile(tile, threshold)

    hashed = vectors.select("ticker", "returns").mapInArrow(
        add_buckets, "ticker STRING, returns ARRAY<DOUBLE>, buckets ARRAY<BIGINT>"
    )
    bucketed = materialize(hashed).selectExpr(
        "ticker", "returns", "posexplode(buckets) AS (band, bucket)"
    )
    tile_keys = ["band", "bucket", "low_block", "high_block"]
    similar_pairs = (
        tile_groups(bucketed, ["band", "bucket"], "ticker", block_size)
        .selectExpr(
            "*",
            "least(block, other_block) AS low_block",
            "greatest(block, other_block) AS high_block",
        )
        .repartition(get_shuffle_partitions(vectors.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(find_tile_pairs, "one STRING, other STRING, similarity DOUBLE")
    )
    return similar_pairs.groupBy(
        expr("least(one, other) AS ticker_a"), expr("greatest(one, other) AS ticker_b")
    ).agg(expr("max(similarity) AS similarity"))


def _find_similar_pairs_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Find similar pairs across a tile's two blocks, or within the block of a diagonal tile."""
    matrix = to_matrix(tile["returns"])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    blocks = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left_idx = np.flatnonzero(blocks == low_block)
    right_idx = np.flatnonzero(blocks == high_block)
    similarities = unit_vectors[left_idx] @ unit_vectors[right_idx].T
    is_similar = similarities >= threshold
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if low_block == high_block else is_similar
    )
    return pa.table(
        {
            "one": tile["ticker"].take(left_idx[rows]),
            "other": tile["ticker"].take(right_idx[columns]),
            "similarity": np.minimum(similarities[rows, columns], 1.0),
        }
    )
