"""Tests for suffix sorting and substring deduplication against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmart.llm import frames
from barmart.llm.substring_dedup import remove_duplicate_substrings
from barmart.llm.suffix_sort import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.compare import assert_rows_equal
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpus import make_documents_df, random_text, collect_records


def assert_matches_brute_force(spark, rows, min_length, **options):
    records = collect_records(
        remove_duplicate_substrings(
            make_documents_df(spark, rows), min_length, **options
        )
    )
    expected = remove_repeated_substrings([text for _, text in rows], min_length)
    assert_rows_equal(
        [(row["doc_id"], row["kept_bytes"], row["removed"]) for row in records],
        [(doc_id, *result) for (doc_id, _), result in zip(rows, expected, strict=True)],
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.text("\0ab", min_size=1, max_size=70), st.integers(1, 9)),
        min_size=1,
    ),
    st.integers(1, 3),
)
def test_sorts_suffixes_within_each_bucket(segments, num_buckets):
    block = "".join(pattern * repeats for pattern, repeats in segments).encode()
    buckets = [range(start, len(block), num_buckets) for start in range(num_buckets)]
    suffixes = np.array([offset for bucket in buckets for offset in bucket])
    sorted_suffixes = SuffixSorter(block).sort(suffixes, suffixes < num_buckets)
    assert sorted_suffixes.tolist() == [
        offset
        for bucket in buckets
        for offset in sorted(bucket, key=lambda offset: block[offset:])
    ]


def test_handles_edge_case_rows_and_min_length_boundaries(spark):
    passage = random_text("passage", 80)
    other_passage = random_text("other", 80)
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{other_passage[:199]}>"),
        (4, f"[{other_passage[:199]}]"),
        # These two halves would match only if substrings could cross document boundaries.
        (5, other_passage[200:300]),
        (6, other_passage[300:400]),
        (7, other_passage[200:400]),
        (8, "x" * 200),
        (9, "y" * 201),
        (10, "héllo € " * 900),
        (
            11,
            random_text("long", 30_000)
            + random_text("twice", 60)
            + "|"
            + random_text("twice", 60),
        ),
        (12, None),
        (13, ""),
        (14, random_text("repeated row", 60)),
        (14, random_text("repeated row", 60)),
        (14, random_text("reused id", 60)),
        (None, "\0" * 150 + passage),
        (None, "\0" * 300),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize(("length", "broadcast_keys"), [(1, 1000), (13, 0), (60, 1000)])
def test_splitting_skewed_buckets_preserves_results(
    spark, monkeypatch, length, broadcast_keys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_keys)
    rng = random.Random(length)
    footer = random_text("footer", 40)
    rows = [
        (
            n,
            random_text(n, 9, "ab")
            + footer[rng.randrange(20) : rng.randrange(30, 130)]
            + f"ä{n}",
        )
        for n in range(120)
    ]
    assert_matches_brute_force(
        spark, [*rows, (-1, "z" * 4000 + "?")], length, bucket_limit=4
    )
