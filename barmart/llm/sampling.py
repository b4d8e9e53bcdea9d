"""Deterministic, size-limited sampling of classifier training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import StructType

from barmart.llm.frames import to_utf8_bytes
from barmart.runtime import create_local_df


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    on: Sequence[str] = ("doc_id",),
) -> tuple[list[bytes], list]:
    """Collect untruncated texts and their labels, up to ``max_rows`` rows and ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``label`` columns and is joined to ``docs`` on the keys in ``on``.
    Sampling is class-balanced and based on a hash of the id, so a rare class is included in full
    before a common one fills the remainder. Null ids, null labels and empty texts are excluded, and
    duplicate rows are counted and sampled once. Only the sampled texts are shuffled or collected.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = labels.groupBy("label").agg(
        approx_count_distinct("doc_id").alias("count")
    )
    class_rows = class_counts.take(max_rows + 1)
    if len(class_rows) > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot hold every class.")
    doc_sizes = docs.select(
        *on, xxhash64("doc_id", "text").alias("key"), octet_length("text").alias("size")
    )
    # Estimate each row's rank in its class to drop rows far beyond the limit before the shuffle.
    expected_rank = expr("pmod(xxhash64(doc_id), 1L << 52) / (1L << 52) * count")
    candidates = (
        labels.join(
            broadcast(
                create_local_df(docs.sparkSession, class_rows, class_counts.schema)
            ),
            "label",
        )
        .withColumn("turn", expected_rank)
        .filter(col("turn") <= 2 * max_rows)
        .distinct()
        .join(doc_sizes.filter("size > 0"), list(on))
        .select("turn", "key", "label", "size")
        .distinct()
        .orderBy("turn", "key", "label")
        .limit(max_rows)
    )
    selected, remaining_bytes = [], max_bytes
    for _, key, label, size in candidates.collect():
        if size <= remaining_bytes:
            selected.append((key, label))
            remaining_bytes -= size

    selected_keys = create_local_df(
        docs.sparkSession,
        {(key,) for key, _ in selected},
        StructType.fromDDL("key long"),
    )
    sample = (
        docs.select(
            xxhash64("doc_id", "text").alias("key"), to_utf8_bytes().alias("text")
        )
        .join(broadcast(selected_keys), "key", "left_semi")
        .distinct()
        .toArrow()
    )
    text_by_key = dict(
        zip(sample["key"].to_pylist(), sample["text"].to_pylist(), strict=True)
    )
    return [text_by_key[key] for key, _ in selected], [label for _, label in selected]
