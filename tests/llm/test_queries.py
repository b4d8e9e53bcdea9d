"""Tests for the built-in corpus queries and the pipeline on a realistic corpus and empty tables."""

import base64
import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barmart.crosscheck import load_sql
from barmart.llm import queries
from barmart.llm.frames import stored
from barmart.llm.recipes import load_standard_vocabulary
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.brute_force import (
    merging_encoder,
    label_near_duplicates,
    remove_repeated_substrings,
)
from tests.llm.corpus import random_text, collect_records, table, with_colliding_columns

ALL = [
    queries.exact_copies,
    queries.warc_round_trip,
    queries.curriculum_mix,
    queries.repeated_substrings,
    queries.license_findings,
    queries.nearest_embeddings,
    queries.near_copies,
    queries.toxicity_scores,
    queries.token_round_trip,
    queries.language_predictions,
    corpus_pipeline.run,
]


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    """Read one column into a dictionary keyed and sorted by the table's id (its first column)."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(
            zip(
                arrow_table[0].to_pylist(),
                arrow_table[column_name].to_pylist(),
                strict=True,
            )
        )
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(market_dir):
    return column(market_dir, "documents", "text")


@pytest.mark.parametrize("query", [queries.exact_copies, queries.nearest_embeddings])
def test_query_matches_reference_sql(spark, market_dir, query):
    assert_matches_sql(query(spark, market_dir), load_sql(query.__name__), market_dir)


def test_license_mentions_match_reference_sql(spark, market_dir):
    findings_df = queries.license_findings(spark, market_dir)
    assert_matches_sql(
        findings_df.drop("labels", "score"), load_sql("license_mentions"), market_dir
    )
    labels = {row.labels for row in findings_df.collect()}
    assert {"mit", "apache,apache-2.0", "gpl,gpl-3.0", "cc-by-nc-4.0"} <= labels


def test_warc_round_trip_preserves_payload_lengths_and_digests(spark, market_dir):
    payloads = {
        page_id: html.encode()
        for page_id, html in column(market_dir, "pages", "html").items()
    }
    assert_rows_equal(
        queries.warc_round_trip(spark, market_dir).drop("record_type", "refers_to"),
        [
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            )
            for page_id, payload in payloads.items()
        ],
    )


def test_curriculum_mix_is_within_half_a_document_of_each_target(spark, market_dir):
    mix_pdf = queries.curriculum_mix(spark, market_dir).toPandas()
    source_stats = mix_pdf.groupby("source_size").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_repeated_substrings_match_brute_force(spark, market_dir, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for (doc_id, text), (retained_bytes, spans) in zip(
            texts.items(), remove_repeated_substrings([*texts.values()], 200)
        )
    ]
    assert_rows_equal(queries.repeated_substrings(spark, market_dir), expected)


def test_near_duplicates_match_brute_force(spark, market_dir, texts):
    doc_ids = list(texts)
    labels = label_near_duplicates(list(texts.values()))
    clusters_df = queries.near_copies(spark, market_dir).select("doc_id", "class_id")
    assert_rows_equal(
        clusters_df,
        [
            (doc_id, doc_ids[label])
            for doc_id, label in zip(doc_ids, labels, strict=True)
        ],
    )


def test_token_ids_match_tiktoken(spark, market_dir, texts):
    reference_encode = merging_encoder(load_standard_vocabulary())
    expected = []
    for doc_id, text in texts.items():
        packed = b"".join(
            token.to_bytes(4, "little") for token in reference_encode(text)
        )
        expected.append(
            (doc_id, len(packed) // 4, sha256(packed), sha256(text.encode()))
        )
    assert_rows_equal(queries.token_round_trip(spark, market_dir), expected)


def test_toxicity_holdout_recall_and_false_positive_rate(spark, large_market_dir):
    toxicity_labels = column(large_market_dir, "labels", "toxic")
    predictions = (
        queries.toxicity_scores(spark, large_market_dir).where("held_out").collect()
    )
    confusion_matrix = Counter(
        (toxicity_labels.get(row.doc_id), row.predicted) for row in predictions
    )
    assert confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_language_id_holdout_accuracy(spark, market_dir):
    languages = column(market_dir, "documents", "lang")
    predictions = (
        queries.language_predictions(spark, market_dir).where("held_out").collect()
    )
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in predictions
    ) > 0.97 * len(predictions)


def test_each_pipeline_stage_transforms_corpus_with_edge_case_rows(
    spark, market_dir, texts
):
    toxicity_labels = column(market_dir, "labels", "toxic")
    corpus_df = spark.read.parquet(f"{market_dir}/documents.parquet")
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, random_text(1, 50)),
        *[(-3, random_text(2, 30_000))] * 2,
    ]
    docs_df = with_colliding_columns(
        corpus_df.unionByName(
            table(spark, edge_cases, "doc_id long, text string"), True
        )
    )
    columns = docs_df.columns
    stage_outputs = []
    expected_order = None
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        result_df = stage(spark, docs_df, market_dir)
        if stage is corpus_pipeline.mix_sources:
            expected_order = result_df.select("doc_id").collect()
        docs_df = stored(result_df)
        stage_outputs.append(collect_records(docs_df))
    non_toxic, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )

    outcomes = Counter(
        (label, doc_id in non_toxic) for doc_id, label in toxicity_labels.items()
    )
    assert outcomes[1, True] + outcomes[0, False] < 0.02 * len(toxicity_labels)
    assert [non_toxic[doc_id] for doc_id in (-1, -2, -3, None)] == [1, 1, 2, 1]
    assert [exact_deduped[doc_id] for doc_id in (-1, -2, -3, None)] == [0, 1, 1, 1]
    doc_ids = sorted(exact_deduped.keys() & texts.keys())
    representative_ids = {
        doc_ids[label]
        for label in label_near_duplicates([texts[doc_id] for doc_id in doc_ids])
    }
    assert (
        near_deduped == Counter({*representative_ids, -2, -3, None})
        and near_deduped.total() < exact_deduped.total()
    )
    assert mixed.keys() < near_deduped.keys() and set(mixed.values()) == {1, 2}
    assert encoded == mixed and all(row["lossless"] for row in stage_outputs[-1])
    assert (
        docs_df.orderBy("training_order").select("doc_id").collect() == expected_order
    )


def test_all_queries_handle_empty_tables(spark, market_dir, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        empty_table = pq.read_schema(f"{market_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(max_workers=6) as pool:
        results = pool.map(
            lambda query: query(spark.newSession(), str(tmp_path)).collect(), ALL
        )
        assert list(results) == [[]] * len(ALL)
