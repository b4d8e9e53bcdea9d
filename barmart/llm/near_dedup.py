"""Near-duplicate clustering with LSH banding over DartMinHash signatures.

Two texts share an edge if the weighted Jaccard similarity of their word shingles, weighted by count,
meets a threshold. Clusters are the connected components of that graph. Signatures only generate
candidate pairs; every pair is verified against the actual shingles.

Buckets are never expanded into all pairs. Each member is compared with the bucket's most central
member, which resolves nearly all buckets in linear time. Members of a bucket that still spans several
clusters then go through `prefix_join`, which finds every remaining edge between them exactly.

Null and blank texts are duplicates of each other, and so are repeated rows. A cluster is identified
by its smallest ``doc_id``, with nulls ordered last.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    expr,
    first,
    size,
    struct,
)

from barmart.llm.arrays import combine, to_list_array, iter_text_chunks
from barmart.llm.dart_minhash import compute_signatures
from barmart.llm.frames import (
    ROW_KEY,
    TEXTS_PER_SHARD,
    pack_rows,
    row_key_columns,
    stored,
    unpack_rows,
    to_utf8_bytes,
    filter_duplicate_keys,
)
from barmart.llm.prefix_join import generate_candidate_pairs
from barmart.llm.shingles import ShingleBags
from barmart.operators.components import connected_components
from barmart.operators.skew import salted_join

# Prevents floating-point rounding from rejecting a similarity equal to the threshold.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH banding parameters.

    A pair with similarity ``s`` shares no band with probability ``(1 - s**band_rows)**bands``.
    With the defaults, this is 5e-5 at the threshold and 2e-10 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``data`` with its shingle digest (``node``) and LSH band hashes (``bands``)."""
        for batch in batches:
            for offset, texts in iter_text_chunks(batch["data"]):
                bags = ShingleBags(texts, self.shingle_words)
                signatures = compute_signatures(
                    bags.weighted(), self.bands * self.band_rows
                )
                band_keys = reduce(
                    combine, signatures.reshape(-1, self.band_rows).T
                ).view(np.int64)
                yield (
                    batch.slice(offset, len(texts))
                    .drop_columns("data")
                    .append_column("node", pa.array(bags.digests(), pa.binary()))
                    .append_column(
                        "bands",
                        to_list_array(band_keys, np.full(len(texts), self.bands)),
                    )
                )

    def tokenise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's ``node`` and the ``tokens`` used to verify similarity."""
        for batch in batches:
            for _, texts in iter_text_chunks(batch["data"]):
                bags = ShingleBags(texts, self.shingle_words)
                tokens = to_list_array(bags.tokens(), bags.sizes)
                yield pa.RecordBatch.from_pydict(
                    {"node": bags.digests(), "tokens": tokens}
                )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` per row; ``kept`` flags one row per cluster."""
    return _assign_clusters(docs, config).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return the representative row of each cluster, preserving the columns of ``docs``."""
    kept_keys = _assign_clusters(docs, config).filter("kept").select(*ROW_KEY)
    return unpack_rows(
        pack_rows(docs, **row_key_columns())
        .dropDuplicates(ROW_KEY)
        .join(kept_keys, ROW_KEY, "left_semi")
    )


def _skew_join(
    left: DataFrame, right: DataFrame, join_key: str, spread_by: str, how="inner"
) -> DataFrame:
    return salted_join(left, right, [join_key], [spread_by], how, TEXTS_PER_SHARD)


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = pack_rows(
        docs,
        **row_key_columns(),
        doc_id=col("doc_id").cast("long"),
        data=to_utf8_bytes(),
    ).drop("row")
    raw_sketches = texts.mapInArrow(
        config.sketch, "id long, tag long, doc_id long, node binary, bands array<long>"
    )
    sort_key = expr(
        "struct(doc_id IS NULL, doc_id, tag, monotonically_increasing_id())"
    )
    sketches = stored(raw_sketches.withColumn("place", sort_key))
    members = _find_bucket_members(sketches)
    candidates = texts.join(members.select("tag").distinct(), "tag", "left_semi")
    token_sets = stored(
        candidates.select("tag", "data")
        .distinct()
        .mapInArrow(config.tokenise, "node binary, tokens array<long>")
    )
    components = _find_components(members, token_sets, config.threshold - _TOLERANCE)

    assignments = stored(
        _skew_join(
            sketches.drop("bands"), components, "node", "place", "left"
        ).selectExpr(*ROW_KEY, "place", "coalesce(component, node) AS component")
    )
    clusters = assignments.groupBy("component").agg(
        F.min("place").alias("keeper"), count("*").alias("class_size")
    )
    return _skew_join(assignments, clusters, "component", "place").selectExpr(
        *ROW_KEY,
        "place.doc_id AS doc_id",
        "keeper.doc_id AS class_id",
        "class_size",
        "place = keeper AS kept",
    )


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each ``node`` in each shared ``band``, with one row's ``tag`` and the node ``count``."""
    nodes = sketches.groupBy("node").agg(
        F.min("tag").alias("tag"), first("bands").alias("bands")
    )
    node_bands = stored(nodes).select("node", "tag", explode("bands").alias("band"))
    return stored(filter_duplicate_keys(node_bands, "band", "node"))


def _find_components(
    members: DataFrame, token_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` with at least one edge."""
    edges = _verify_pairs(_pair_with_bucket_centres(members), token_sets, threshold)
    components = stored(connected_components(edges, "node", "other"))
    unresolved = stored(
        token_sets.join(_find_unresolved_nodes(members, components), "node")
    )
    missed_edges = _verify_pairs(
        generate_candidate_pairs(unresolved, threshold), unresolved, threshold
    )
    if missed_edges.isEmpty():
        return components
    merged = connected_components(missed_edges, "component", "rival").toDF(
        "component", "merged"
    )
    # A node with no edge from the first pass is a singleton component.
    nodes = components.union(
        merged.selectExpr("component AS node", "component")
    ).distinct()
    return _skew_join(nodes, merged, "component", "node", "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair members with their bucket's likely original: the node with the largest total bucket size."""
    scored = members.withColumn(
        "centrality", expr("sum(count) OVER (PARTITION BY node)")
    )
    centres = scored.groupBy("band").agg(
        F.max(struct("centrality", "node")).node.alias("other")
    )
    pairs = _skew_join(members.select("band", "node"), centres, "band", "node")
    return pairs.filter("node != other").select("node", "other").distinct()


def _verify_pairs(
    pairs: DataFrame, token_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    pairs = stored(pairs)
    if pairs.isEmpty():
        return pairs
    joined = pairs
    for join_key, salt_col in (("node", "other"), ("other", "node")):
        tokens = token_sets.selectExpr(
            f"node AS {join_key}", f"tokens AS {join_key}_tokens"
        )
        key_counts = pairs.groupBy(join_key).count()
        joined = salted_join(
            joined, tokens, [join_key], [salt_col], "inner", TEXTS_PER_SHARD, key_counts
        )
    intersection_size = size(array_intersect("node_tokens", "other_tokens"))
    total_size = size("node_tokens") + size("other_tokens")
    verified = joined.filter(
        intersection_size * (1 + threshold) >= total_size * threshold
    )
    return stored(verified.select(*pairs.columns))


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for members of buckets that may have undiscovered edges."""
    assignments = stored(
        members.filter("count > 2")
        .join(components, "node", "left")
        .selectExpr("band", "node", "coalesce(component, node) AS component")
    )
    bucket_flags = assignments.groupBy("band").agg(
        expr("min(component) != max(component) AS mixed")
    )
    unresolved = _skew_join(
        assignments, bucket_flags.filter("mixed"), "band", "node", "left_semi"
    )
    return unresolved.select("node", "component").distinct()
