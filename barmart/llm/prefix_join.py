"""Prefix filtering for Jaccard set similarity joins, with no false negatives.

With tokens sorted by ascending frequency, the prefixes of two similar sets must share a token; see
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). Boilerplate shared
by many texts sorts last, so it generates no pairs. Sets with overlapping prefixes are compared using
small bitmaps before the pair is emitted; see Sandes et al., "Bitmap Filter" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from barmart.llm.frames import TEXTS_PER_SHARD, stored, filter_duplicate_keys
from barmart.operators.skew import salted_join

_BITMAP_WORDS = 8


def generate_candidate_pairs(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Return (``node``, ``other``) candidates, including every similar pair across components.

    ``token_sets`` holds each ``node`` with its ``component`` and distinct, uniformly hashed ``tokens``.
    In the output, ``component`` is the component of ``node`` and ``rival`` is that of ``other``.
    """
    # Minimum intersection size, as a fraction of the two sets' combined size.
    min_overlap = threshold / (1 + threshold)
    prefixes = stored(
        _rank_shared_tokens(token_sets).filter(
            col("own.left") >= col("own.size") * threshold
        )
    )
    # A shorter prefix is sufficient for the smaller set of a pair.
    index_prefixes = prefixes.filter(
        col("own.left") >= col("own.size") * 2 * min_overlap
    )
    index_prefixes = index_prefixes.toDF("token", "rival", "other")

    # Join on components before their members to avoid self-joining a large component.
    probes = _skew_join(
        prefixes, index_prefixes.select("token", "rival").distinct(), ["token"]
    )
    matches = _skew_join(
        probes.filter("component != rival"), index_prefixes, ["token", "rival"]
    )
    is_ordered = expr("(own.size, own.node) > (other.size, other.node)")
    can_meet_threshold = (
        _overlap_upper_bound() >= expr("own.size + other.size") * min_overlap
    )
    pairs = matches.filter(is_ordered & can_meet_threshold)
    return pairs.selectExpr(
        "own.node", "other.node AS other", "component", "rival"
    ).distinct()


def _skew_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return salted_join(left, right, keys, ["own.node"], rows_per_shard=TEXTS_PER_SHARD)


def _rank_shared_tokens(token_sets: DataFrame) -> DataFrame:
    """Return a row for each ``token`` a set shares with another, with set metadata in ``own``.

    The struct holds the set's ``size``, the count (``shared``) and ``bitmap`` of its shared tokens,
    and how many of those remain in frequency order, including the current token (``left``).
    """
    tokens = token_sets.selectExpr(
        "node", "component", "size(tokens) size", "explode(tokens) token"
    )
    word_index = f"pmod(shiftright(token, 6), {_BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(token & 63))"
    word_exprs = (
        f"bit_xor(IF({word_index} = {n}, {bit_mask}, 0))" for n in range(_BITMAP_WORDS)
    )
    set_stats = (
        filter_duplicate_keys(tokens, "token", "node")
        .groupBy("node", "component", "size")
        .agg(
            expr(
                "sort_array(collect_list(struct(count, token)), false).token AS from_back"
            ),
            expr("count(*) AS shared"),
            expr(f"array({', '.join(word_exprs)}) AS bitmap"),
        )
    )
    return set_stats.selectExpr(
        "*", "posexplode(from_back) AS (behind, token)"
    ).selectExpr(
        "token",
        "component",
        "struct(node, size, shared, bitmap, behind + 1 AS left) AS own",
    )


def _overlap_upper_bound() -> Column:
    """Bound the overlap at two sets' first common token. Each differing bit implies an unshared token."""
    bit_diffs = (
        f"bit_count(own.bitmap[{n}] ^ other.bitmap[{n}])" for n in range(_BITMAP_WORDS)
    )
    bitmap_bound = f"(own.shared + other.shared - {' - '.join(bit_diffs)}) / 2"
    return expr(f"least(own.left, other.left, {bitmap_bound})")
