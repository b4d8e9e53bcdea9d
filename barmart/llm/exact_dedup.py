"""Exact deduplication by a 128-bit content hash, confirmed by comparing the bytes.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Null text is treated as empty. Each duplicate group keeps the row with the smallest
``doc_id`` (nulls last); if several rows share that id, exactly one is kept.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, md5, regexp_replace

from barmart.llm.frames import TEXTS_PER_SHARD, pack_rows, stored, unpack_rows
from barmart.operators.skew import salted_join


def normalise_text(text_col: str = "text") -> Column:
    """Normalise text for comparison by collapsing ASCII whitespace and treating null as empty."""
    # Single spaces are already normalised, and skipping them saves one replacement per word.
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return regexp_replace(coalesce(text_col, lit("")), whitespace_pattern, " ")


def mark_exact_duplicates(
    docs_df: DataFrame, hash_fn: Callable[[Column], Column] = md5
) -> DataFrame:
    """Add each row's duplicate group ``keep_id`` and ``group_size``, and a ``kept`` flag.

    ``hash_fn`` must return a hexadecimal hash. Hash collisions never merge different texts.
    """
    return unpack_rows(
        _group_duplicates(docs_df, hash_fn),
        keep_id="keep_id",
        group_size="size",
        kept="kept",
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, leaving the columns of ``docs_df`` unchanged."""
    return unpack_rows(_group_duplicates(docs_df, md5).filter("kept"))


def _group_duplicates(
    docs_df: DataFrame, hash_fn: Callable[[Column], Column]
) -> DataFrame:
    """Assign rows to duplicate groups, comparing full text only for rows that share a hash.

    Partial aggregation reduces duplicates to one row per task before the shuffle on text, and
    every join is salted to handle skew.
    """
    hashed_df = pack_rows(docs_df, hash=hash_fn(normalise_text()), doc_id=col("doc_id"))
    duplicate_hashes_df = stored(hashed_df.groupBy("hash").count().filter("count > 1"))
    join_on_hash = partial(
        salted_join,
        keys=["hash"],
        spread_by=["doc_id"],
        rows_per_shard=TEXTS_PER_SHARD,
        counts=duplicate_hashes_df,
    )
    # The duplicate hashes grow with the corpus, so they are never broadcast. A shuffle hash join
    # avoids sorting the texts.
    unique_df, candidates_df = (
        join_on_hash(
            hashed_df,
            duplicate_hashes_df.select("hash"),
            how=how,
            strategy="shuffle_hash",
        )
        for how in ("left_anti", "left_semi")
    )
    # Materialise the rows with their generated ids so that tie-breaking is stable across reads.
    sort_key = expr("struct(doc_id IS NULL, doc_id, monotonically_increasing_id())")
    candidates_df = stored(candidates_df.withColumn("place", sort_key))
    normalised_text = normalise_text("row.text")
    groups_df = candidates_df.groupBy("hash", normalised_text.alias("content")).agg(
        F.min("place").alias("keeper"), count("*").alias("size")
    )
    matched_df = join_on_hash(candidates_df, groups_df).filter(
        normalised_text == col("content")
    )
    return matched_df.selectExpr(
        "row", "keeper.doc_id AS keep_id", "size", "place = keeper AS kept"
    ).union(unique_df.selectExpr("row", "doc_id", "1L", "true"))
