"""Tests for DartMinHash and near-duplicate clustering against exact weighted Jaccard similarity."""

import random

import numpy as np
import pytest

from barmart.llm.arrays import mix64
from barmart.llm.dart_minhash import WeightedSets, compute_signatures
from barmart.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from barmart.llm.prefix_join import generate_candidate_pairs
from tests.compare import assert_rows_equal
from tests.llm.brute_force import label_near_duplicates
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    collect_records,
    table,
    random_words,
)


def apply_random_edits(original: list[str], num_edits: int, seed: object) -> list[str]:
    edited = list(original)
    for index in random.Random(str(seed)).sample(range(len(edited)), num_edits):
        edited[index] = f"{seed}-{index}"
    return edited


@pytest.mark.parametrize("scale", [0.01, 1, 300])
@pytest.mark.parametrize("size", [3, 2000])
def test_signature_match_rate_approximates_weighted_jaccard(scale, size):
    weights = np.random.default_rng(size).exponential(scale, (2, size))
    elements = mix64(np.arange(size, dtype=np.uint64))
    sets = WeightedSets(np.repeat([0, 1], size), np.tile(elements, 2), weights.ravel())
    signature_a, signature_b = compute_signatures(sets, 4096)
    exact_jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(exact_jaccard, abs=0.03)
    assert (
        compute_signatures(sets.only(sets.owners == 0), 4096)[0] == signature_a
    ).all()


def test_clusters_match_brute_force(spark):
    texts = [random_words("chain", 120)]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], 2, step))
    # Variants of a text not in the corpus are near the threshold, so their buckets span clusters.
    texts += [
        apply_random_edits(random_words("absent", 130), 1 + n % 3, f"v{n}")
        for n in range(150)
    ]
    texts += [
        random_words("shared passage", 70) + random_words(n, 4 + n % 30)
        for n in range(120)
    ]
    # One pair with similarity exactly at the 0.8 threshold, and one just below it.
    texts += [
        random_words("edge", 104),
        random_words("edge", 84),
        random_words("short", 104),
        random_words("short", 83),
    ]
    # Identical shingle sets with very different frequencies.
    texts += [
        random_words("refrain", 6) * 3,
        random_words("refrain", 6) * 30,
        random_words("refrain", 6) * 33,
    ]
    texts = [" ".join(words) for words in texts]
    labels = label_near_duplicates(texts)
    assert labels[-7:] == [296, 296, 298, 299, 300, 301, 301]
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts))),
        [(n, label, labels.count(label), n == label) for n, label in enumerate(labels)],
    )


def test_deduplicates_edge_case_rows_and_large_cluster(spark):
    long_text = random_text("long", 100_000)
    rows = [
        (2, None),
        (3, " \n"),
        (4, "Two words"),
        (4, "Two words"),
        (None, "two\tWORDS"),
        (4, "two other words"),
        (None, "no id"),
        (6, long_text),
        (7, long_text + " and more"),
        *(
            (n, " ".join(apply_random_edits(random_words("original", 100), 1, n)))
            for n in range(10, 1200)
        ),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [(row["doc_id"], row["text"]) for row in collect_records(deduplicated_df)]
    assert_rows_equal(actual, [rows[n] for n in (0, 2, 5, 6, 7, 9)])


def test_avoids_quadratic_candidate_pairs_for_variants_just_below_threshold(spark):
    rng = random.Random(3)
    original = [rng.getrandbits(63) for _ in range(100)]
    variants = [
        rng.sample(original, 91) + [rng.getrandbits(63) for _ in range(9)]
        for _ in range(400)
    ]
    rows = [(n, n, tokens) for n, tokens in enumerate([original, *variants])]
    pairs_df = generate_candidate_pairs(
        table(spark, rows, "node int, component int, tokens array<long>"), 0.8
    )
    candidate_pairs = {
        tuple(sorted(pair)) for pair in pairs_df.select("node", "other").collect()
    }
    assert (
        candidate_pairs >= {(0, n) for n in range(1, 401)}
        and len(candidate_pairs) < 500
    )
