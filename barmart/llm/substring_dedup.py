"""Exact deduplication of long substrings in a corpus using blockwise suffix sorting.

The full suffix array is never materialised or shuffled. Suffixes are partitioned into buckets
(`suffix_buckets`), each bucket is sorted independently (`suffix_sort`), and duplicates are found by
comparing adjacent suffixes. Two optimisations reduce cost and skew without missing any duplicates:

- Bucket sizes are counted first, without the text. An anchor that occurs once has nothing to be
  compared with, so most of the corpus is never shuffled as segments.
- A skewed bucket, such as one for a common footer, is not sorted in a single task. Its distinct
  segments are repartitioned by longer anchors, and finally by their full windows.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barmart.llm.frames import (
    ROW_KEY,
    TEXTS_PER_SHARD,
    pack_rows,
    row_key_columns,
    split_by_key,
    stored,
    unpack_rows,
    to_utf8_bytes,
)
from barmart.llm.suffix_buckets import (
    ANCHOR_SCHEMA,
    RANGE_SCHEMA,
    SEGMENT_SCHEMA,
    SuffixBucketer,
)
from barmart.operators.skew import salted_join

_RESULT_SCHEMA = "kept binary, removed array<struct<start: long, stop: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, bucket_limit: int = 8192
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Adds ``kept_bytes``, the remaining UTF-8 bytes of ``text``, and ``removed``, the merged removed
    ranges as ``start`` and exclusive ``stop``. A range may split a multi-byte character. Matches
    never span documents, but may overlap or occur in the same document. All occurrences are removed,
    including the first, so duplicate rows all lose their text. Null text is treated as empty, and
    ids may be null or non-unique. Buckets with more than ``bucket_limit`` segments are treated as
    skewed, which does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1.")
    rows = pack_rows(docs, **row_key_columns())
    texts = rows.select(*ROW_KEY, to_utf8_bytes("row.text").alias("data"))
    anchor_sizes = sorted({max(length // 4, 1), length - length // 12, length})
    bucketers = [SuffixBucketer(length, size) for size in anchor_sizes]
    ranges = stored(
        _find_duplicate_ranges(texts, bucketers, bucket_limit)
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_set(struct("start", "stop"))).alias("ranges"))
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    @arrow_udf(_RESULT_SCHEMA)
    def remove_ranges_udf(
        data: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (data, starts, stops))
        return pa.array(map(_remove_ranges, *columns), arrow_type)

    deduped = rows.join(ranges, ROW_KEY, "left").withColumn(
        "cut",
        remove_ranges_udf(to_utf8_bytes("row.text"), "ranges.start", "ranges.stop"),
    )
    return unpack_rows(deduped, kept_bytes="cut.kept", removed="cut.removed")


def _remove_ranges(
    data: bytes, starts: list[int] | None, stops: list[int] | None
) -> tuple[bytes, list]:
    kept_chunks, removed_ranges, cursor = [], [], 0
    for start, stop in zip(starts or (), stops or (), strict=True):
        if removed_ranges and start <= cursor:
            start = removed_ranges.pop()[0]
        else:
            kept_chunks.append(data[cursor:start])
        cursor = max(cursor, stop)
        removed_ranges.append((start, cursor))
    return b"".join([*kept_chunks, data[cursor:]]), removed_ranges


def _find_duplicate_ranges(
    texts: DataFrame, bucketers: Sequence[SuffixBucketer], bucket_limit: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover all duplicate windows in ``texts``."""
    bucketer, *finer_bucketers = bucketers
    segments = _find_shared_segments(texts, bucketer)
    skewed_anchors = stored(
        segments.groupBy("anchor").count().where(f"count > {bucket_limit}")
    )
    if skewed_anchors.isEmpty():
        return _sort_suffix_buckets(segments, bucketer)

    skewed, non_skewed = split_by_key(
        segments, skewed_anchors, "anchor", [*ROW_KEY, "start"]
    )
    # Two copies of a segment are enough to detect it as a duplicate.
    distinct_segments = stored(
        skewed.groupBy("anchor", "data")
        .count()
        .withColumn("segment", monotonically_increasing_id())
    )
    copies = distinct_segments.selectExpr(
        "segment AS id",
        "explode(sequence(1L, least(count, 2))) AS tag",
        "anchor",
        "data",
    )
    if finer_bucketers:
        relative_ranges = _find_duplicate_ranges(
            copies.drop("anchor"), finer_bucketers, bucket_limit
        )
    else:
        relative_ranges = _sort_suffix_buckets(
            copies.withColumn("start", lit(0).cast("long")), bucketer
        )
    segment_ranges = (
        relative_ranges.where("tag = 1")
        .groupBy(col("id").alias("segment"))
        .agg(collect_list(struct("start", "stop")).alias("ranges"))
        .join(distinct_segments, "segment")
    )
    skewed_ranges = salted_join(
        skewed,
        segment_ranges,
        ["anchor", "data"],
        [*ROW_KEY, "start"],
        "inner",
        TEXTS_PER_SHARD,
        distinct_segments,
    ).selectExpr(*ROW_KEY, "start", "explode(ranges) AS own")
    return _sort_suffix_buckets(non_skewed, bucketer).union(
        skewed_ranges.selectExpr(*ROW_KEY, "start + own.start", "start + own.stop")
    )


def _find_shared_segments(texts: DataFrame, bucketer: SuffixBucketer) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    singleton_starts = (
        texts.mapInArrow(bucketer.list_anchors, ANCHOR_SCHEMA)
        .groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("n"),
            *(F.max(c).alias(c) for c in [*ROW_KEY, "start"]),
        )
        .where("n = 1")
        .groupBy(*ROW_KEY)
        .agg(collect_list("start").alias("lonely"))
    )
    annotated_texts = texts.join(stored(singleton_starts), ROW_KEY, "left")
    return stored(annotated_texts.mapInArrow(bucketer.cut_segments, SEGMENT_SCHEMA))


def _sort_suffix_buckets(segments: DataFrame, bucketer: SuffixBucketer) -> DataFrame:
    buckets = segments.repartition("anchor").sortWithinPartitions("anchor")
    return buckets.mapInArrow(bucketer.sort_buckets, RANGE_SCHEMA)
