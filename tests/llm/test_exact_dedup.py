"""Tests for exact deduplication: edge cases, hash collisions and skewed duplicate groups."""

import pytest
from pyspark.sql.functions import length, lit, md5

from barmart.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, random_text, collect_records

LONG = random_text("long", 200_000)
# Input doc_id and text, followed by the expected keep_id, group_size and kept.
CASES = [
    (7, "a b", 3, 4, False),
    (3, "a \t\r\n\x0b\x0cb", 3, 4, True),
    (3, "a \t\r\n\x0b\x0cb", 3, 4, False),
    (None, "a\nb", 3, 4, False),
    (4, " a b", 4, 1, True),
    (5, "A b", 5, 1, True),
    (6, "a\u00a0b", 6, 1, True),
    (9, None, -8, 2, False),
    (-8, "", -8, 2, True),
    (10, "\n\n", 10, 1, True),
    (None, "alone", None, 1, True),
    (11, LONG, 11, 2, True),
    (12, LONG, 11, 2, False),
    (11, LONG + "!", 11, 1, True),
]


@pytest.mark.parametrize(
    "digest", [md5, lambda text: length(text) % 2], ids=["md5", "one bit"]
)
def test_groups_only_identical_normalised_texts(spark, digest):
    records = collect_records(
        mark_exact_duplicates(
            make_documents_df(spark, [case[:2] for case in CASES]), digest
        )
    )
    columns = ["doc_id", "text", "keep_id", "group_size", "kept"]
    assert_rows_equal([[row[name] for name in columns] for row in records], CASES)


def test_deduplicates_skewed_group_and_preserves_input_columns(spark):
    docs_df = make_documents_df(
        spark, [(n, "same" if n % 10 else str(n)) for n in range(3000)]
    )
    docs_df = docs_df.withColumn("kept", lit("mine"))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(n, "mine") for n in [1, *range(0, 3000, 10)]]
    assert_rows_equal(
        [(row["doc_id"], row["kept"]) for row in collect_records(deduplicated_df)],
        expected,
    )


def test_output_column_replaces_input_column_with_same_name(spark):
    docs_df = make_documents_df(spark, [(1, "a")]).withColumn("KEPT", lit("mine"))
    (row,) = collect_records(mark_exact_duplicates(docs_df))
    assert row["kept"] is True and "KEPT" not in row
