"""Tests that operators with a shuffle return the same rows when stages are retried."""

from barmart.llm import queries
from tests.compare import assert_rows_equal
from tests.faults import losing_shuffle_output

SHUFFLE_QUERIES = [
    queries.exact_copies,
    queries.warc_round_trip,
    queries.curriculum_mix,
    queries.repeated_substrings,
    queries.nearest_embeddings,
    queries.near_copies,
]


def test_results_are_unchanged_after_shuffle_output_loss(spark, market_dir):
    baseline_results = [query(spark, market_dir).toArrow() for query in SHUFFLE_QUERIES]
    with losing_shuffle_output(spark):
        for query, expected in zip(SHUFFLE_QUERIES, baseline_results, strict=True):
            assert_rows_equal(query(spark, market_dir), expected)
