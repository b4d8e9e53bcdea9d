"""Exact top-k maximum inner product search, with an M-tree per shard.

An extra coordinate gives all vectors in a shard the same norm. A query's nearest neighbour is
then the vector with the largest inner product, and the triangle inequality applies. See Ciaccia et
al., "M-tree: An Efficient Access Method for Similarity Search in Metric Spaces" (VLDB 1997).
"""

import heapq
import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, floor, lit, transform, when

from barmart.llm.arrays import expand_counts
from barmart.operators.ordering import top_n_per_key
from barmart.runtime import get_shuffle_partitions

# Below this squared norm, no inner product overflows a 64-bit integer.
_MAX_SQUARED_LENGTH = 2.0**62
# Relative tolerance added to distance bounds, so that rounding errors never prune a tie.
_TOLERANCE = 1e-6
# Smaller query blocks do not justify the cost of rebuilding a shard's tree.
_MIN_BLOCK_SIZE = 1024


@dataclass
class _Page:
    """An M-tree node, holding data vectors in a leaf and routing vectors in an internal node."""

    rows: np.ndarray
    vectors: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    children: list["_Page"]


class MTree:
    """A bulk-loaded tree over integer ``vectors``, with at most ``page_size`` entries per page."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_size: int = 256):
        self._ids = ids
        self._vectors = vectors
        self._page_size = page_size
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        self._squared_length = float(squared_norms.max())
        self._points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self._root = self._load(np.arange(len(ids)), parent=0)
        self.distance_count = 0
        """Total number of distance computations across all searches."""

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - self._points[centre], axis=1)

    def _load(self, rows: np.ndarray, parent: int) -> _Page:
        children, radii = [], np.zeros(len(rows))
        if len(rows) > self._page_size:
            groups = self._split(rows)
            rows = np.array([self._medoid(group) for group in groups])
            radii = np.array(
                [self._distances(*cluster).max() for cluster in zip(groups, rows)]
            )
            children = [self._load(*cluster) for cluster in zip(groups, rows)]
        return _Page(
            rows, self._vectors[rows], self._distances(rows, parent), radii, children
        )

    def _split(self, rows: np.ndarray) -> list[np.ndarray]:
        """Bisect groups between two distant pivots. Splits stay balanced even with duplicates."""
        groups = [rows]
        while len(groups[0]) > self._page_size and 2 * len(groups) <= self._page_size:
            halves = []
            for group in groups:
                pivot_a = group[self._distances(group, group[0]).argmax()]
                pivot_b = group[self._distances(group, pivot_a).argmax()]
                projections = self._points[group] @ (
                    self._points[pivot_b] - self._points[pivot_a]
                )
                halves += np.array_split(group[np.argsort(projections)], 2)
            groups = halves
        return groups

    def _medoid(self, rows: np.ndarray) -> int:
        points = self._points[rows]
        return rows[(points @ points.mean(axis=0)).argmax()]

    def search(
        self, query: np.ndarray, k: int, skip: int | None = None
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (id, score) pairs, excluding id ``skip``. Ties go to the smaller id.

        Pages are visited in order of their distance lower bound. An entry can often be pruned using
        its stored distance to its parent, without computing its distance to the query.
        """
        squared_norm_sum = self._squared_length + float(query @ query)
        tolerance = _TOLERANCE * math.sqrt(squared_norm_sum)

        def to_distance(scores: np.ndarray | int) -> np.ndarray:
            return np.sqrt(np.maximum(squared_norm_sum - 2.0 * scores, 0))

        top_k: list[tuple[int, int]] = []
        search_radius, tiebreaker = math.inf, count()
        queue = [
            (0.0, next(tiebreaker), to_distance(self._vectors[0] @ query), self._root)
        ]
        while queue and queue[0][0] <= search_radius:
            _, _, parent_distance, page = heapq.heappop(queue)
            candidates = np.flatnonzero(
                np.abs(page.to_parent - parent_distance) - page.radii <= search_radius
            )
            scores = page.vectors.take(candidates, axis=0) @ query
            self.distance_count += len(candidates)
            if page.children:
                for entry, distance in zip(
                    candidates, to_distance(scores), strict=True
                ):
                    if (lower_bound := distance - page.radii[entry]) <= search_radius:
                        heapq.heappush(
                            queue,
                            (
                                lower_bound,
                                next(tiebreaker),
                                distance,
                                page.children[entry],
                            ),
                        )
                continue
            meets_cutoff = scores >= -top_k[-1][0] if len(top_k) == k else slice(None)
            hits = zip(
                (-scores[meets_cutoff]).tolist(),
                self._ids[page.rows[candidates[meets_cutoff]]].tolist(),
            )
            top_k = sorted([*top_k, *(entry for entry in hits if entry[1] != skip)])[:k]
            if len(top_k) == k:
                search_radius = (
                    math.sqrt(max(squared_norm_sum + 2.0 * top_k[-1][0], 0)) + tolerance
                )
        return [(vec_id, -negated_score) for negated_score, vec_id in top_k]


def quantise(column: str, scale: float) -> Column:
    """Quantise each vector component to ``floor(scale * x)``.

    Returns null if the vector is null, has a null or non-finite component, or has a norm so large
    that its scores might overflow 64 bits.
    """
    scaled = transform(column, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(
        squared_norm < _MAX_SQUARED_LENGTH, transform(scaled, lambda x: floor(x))
    )


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer array ``vector``. Ties go to the smaller id, and a
    query never matches its own id. Rows with a null id or vector are dropped; short vectors are
    zero-padded. Queries are deduplicated but vectors are not, so each copy of a vector can appear
    in the results.

    Vectors are hashed into shards of about ``shard_rows`` and queries into blocks of up to about
    ``block_queries``. A task searches one (shard, block) tile at a time, which bounds its memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    columns = [
        "CAST(vec_id AS long) AS vec_id",
        "CAST(vector AS array<long>) AS vector",
    ]
    vectors = vectors.selectExpr(*columns).dropna()
    queries = queries.selectExpr(*columns).dropna().distinct()
    num_shards = math.ceil(vectors.count() / shard_rows) or 1
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    num_blocks = choose_block_count(
        queries.count(), block_queries, tasks_per_shard=num_partitions / num_shards
    )
    shard_sql = f"pmod(xxhash64(vec_id), {num_shards})"
    block_sql = f"pmod(xxhash64(vec_id), {num_blocks})"
    tiles = vectors.selectExpr(
        "*",
        "false AS asks",
        f"{shard_sql} AS shard",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
    ).union(
        queries.selectExpr(
            "*", "true", f"explode(sequence(0L, {num_shards - 1}))", block_sql
        )
    )
    # Assign tiles round-robin. Hash partitioning would give some tasks several and others none.
    num_tasks = min(num_partitions, num_shards * num_blocks)
    tiles = tiles.withColumn(
        "task", expr(f"int((shard * {num_blocks} + block) % {num_tasks})")
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    candidates = (
        tiles.repartitionById(num_tasks, "task")
        .groupBy("task", "shard", "block")
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    ranked = top_n_per_key(candidates, ["query_id"], "score DESC, vec_id", k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def choose_block_count(
    num_queries: int, block_queries: int, tasks_per_shard: float
) -> int:
    """Return the fewest blocks that fit in a task and use all tasks. Each replicates all vectors."""
    blocks_for_parallelism = min(tasks_per_shard, num_queries / _MIN_BLOCK_SIZE)
    return math.ceil(max(num_queries / block_queries, blocks_for_parallelism, 1))


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    lengths = pc.list_value_length(tile["vector"]).to_numpy()
    matrix = np.zeros((len(ids), lengths.max()), np.int64)
    matrix[expand_counts(lengths)] = pc.list_flatten(tile["vector"]).to_numpy()
    hits = []
    if not is_query.all():
        tree = MTree(ids[~is_query], matrix[~is_query])
        for query_id, query in zip(
            ids[is_query].tolist(), matrix[is_query], strict=True
        ):
            hits += [(query_id, *hit) for hit in tree.search(query, k, skip=query_id)]
    columns = np.array(hits, np.int64).reshape(-1, 3).T
    return pa.table(list(columns), ["query_id", "vec_id", "score"])
