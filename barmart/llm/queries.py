"""Predefined queries that run each corpus operator on a full input table and report the results."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, sha2, size

from barmart.llm import bpe, recipes
from barmart.llm.exact_dedup import mark_exact_duplicates, normalise_text
from barmart.llm.inputs import read_table
from barmart.llm.language_id import fit_language_model, identify_languages
from barmart.llm.license_templates import TEMPLATES
from barmart.llm.licenses import scan_licenses
from barmart.llm.mtree import quantise, find_top_inner_products
from barmart.llm.near_dedup import cluster_near_duplicates
from barmart.llm.substring_dedup import remove_duplicate_substrings
from barmart.llm.toxicity import fit_toxicity_model, score_toxicity
from barmart.llm.warc import read_warc, write_warc
from barmart.runtime import resolve_output_dir

# Keywords for the three most common licence families, used as templates without markup.
_LICENSE_KEYWORDS = {
    "mit": "MIT License",
    "apache": "Apache License",
    "gpl": "General Public License",
}


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", sha2(normalise_text(), 256).alias("text_sha256")
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def warc_round_trip(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back and return each page's record metadata."""
    warc_dir = resolve_output_dir(spark, out_dir)
    write_warc(read_table(spark, sf_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions in the standard curriculum."""
    curriculum = recipes.build_standard_curriculum(
        read_table(spark, sf_dir, "documents")
    )
    return curriculum.accounts().selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics after removing duplicate 200-byte substrings."""
    deduped = remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), 200
    )
    n_removed_expr = (
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start)"
    )
    return deduped.selectExpr(
        "doc_id",
        f"length(kept_bytes) + {n_removed_expr} AS n_bytes",
        f"{n_removed_expr} AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence keyword matches and the labels of all matching templates.

    The score is the fraction of the document's words covered by a match.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scanned = scan_licenses(docs, [*_LICENSE_KEYWORDS.items(), *TEMPLATES])
    mentions = F.filter(
        "licenses", lambda match: match.template < len(_LICENSE_KEYWORDS)
    )
    return scanned.withColumn("mentions", mentions).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(mentions) AS long) AS n_base",
        "array_min(mentions.start_word) AS first_word",
        "array_max(mentions.start_word) AS last_word",
        "array_join(array_sort(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(licenses.label)), ',') AS labels",
        "licensed_words / greatest(n_words, 1) AS score",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 other vectors by quantised inner product for every 50th embedding."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return find_top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of three folds from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    is_holdout = _in_fold(1, 3)
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_holdout)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= recipes.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    vocabulary = recipes.load_standard_vocabulary(tokenizer_dir)
    encoded = bpe.encode(read_table(spark, sf_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = _in_fold(2, 4)
    model = fit_language_model(docs.filter(~is_holdout))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        col("lang_ambiguous").alias("ambiguous"),
    )
