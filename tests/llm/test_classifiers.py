"""Tests for the toxicity and language classifiers: holdout accuracy, edge cases and sampling."""

import random
from itertools import combinations

import numpy as np
import pytest

from barmart.llm import language_id, toxicity
from barmart.llm.sampling import collect_labelled_sample
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    collect_records,
    table,
    with_colliding_columns,
    random_words,
)

# Synthetic test data: mild insults, and alphabets that each represent a language.
INSULTS = ["nincompoop", "blockheaded", "dunderhead"]
ALPHABETS = {"aa": "aeiklmnst", "bb": "aeioprstu", "cc": "абвгдеор", "dd": "éèaeilnrs"}
ALPHABETS["ee"] = "日本語文"


def comment(seed: int, *extra: str) -> str:
    return " ".join(
        [*random.Random(seed).choices(random_words("everyday", 400), k=30), *extra]
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [(n, comment(n, *INSULTS[n % 12 :][:1])) for n in range(600)]
    labels = [(n, int(n % 12 < 3)) for n in range(600)]
    edge_case_labels = [(None, 1), (5, None), (0, 1), (999, 1), (600, 1)]
    return toxicity.fit_toxicity_model(
        make_documents_df(spark, [*rows, rows[0], (600, None), (None, "no id")]),
        with_colliding_columns(
            table(spark, labels + edge_case_labels, "doc_id long, toxic int")
        ),
    )


@pytest.fixture(scope="module")
def language_model(spark):
    languages = [*ALPHABETS] * 8 + ["aa"] * 200
    rows = [
        (n, random_text(n, 40, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [rows[0], (None, "no id", "zz")]
    rows += [(-1, "unlabelled", None), (-2, None, "xx"), (-3, "1 2", "yy")]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    return language_id.fit_language_model(with_colliding_columns(docs_df), max_rows=80)


def test_sample_is_bounded_balanced_untruncated_and_deterministic(spark):
    docs_df = make_documents_df(spark, [(n, f"{n:010d}") for n in range(1000)])
    labels_df = table(
        spark, [(n, n < 12) for n in range(1000)], "doc_id long, label boolean"
    )
    texts, labels = collect_labelled_sample(
        docs_df, labels_df, max_rows=100, max_bytes=10_000
    )
    assert (len(texts), sum(labels)) == (100, 12)
    assert labels == [int(text) < 12 for text in texts]
    assert collect_labelled_sample(docs_df.repartition(3), labels_df, 100, 305) == (
        texts[:30],
        labels[:30],
    )


def test_heavily_duplicated_row_does_not_skew_sample(spark):
    # Rows from 1000 onwards are duplicates of the first row.
    ids_df = spark.range(300_000).selectExpr("IF(id < 1000, id, 0) AS doc_id")
    docs_df = ids_df.selectExpr("doc_id", "string(doc_id) AS text")
    labels_df = ids_df.selectExpr("doc_id", "doc_id < 12 AS label")
    texts, labels = collect_labelled_sample(
        docs_df, labels_df, max_rows=100, max_bytes=10_000
    )
    assert (len(set(texts)), sum(labels)) == (100, 12)


def test_duplicate_ids_do_not_mix_language_labels(spark):
    languages = ["aa", "cc"] * 9
    rows = [
        (n // 2, random_text(n, 40, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    predictions_df = language_id.identify_languages(
        docs_df, language_id.fit_language_model(docs_df)
    )
    assert predictions_df.filter("lang_pred != lang OR lang_ambiguous").isEmpty()


def test_toxicity_model_generalises_to_unseen_texts_and_misspellings(
    spark, toxicity_model
):
    suffixes = [
        "NINCOMPOOP!",
        "dunderhead",
        "nincompooop",
        "blockheadedd",
        "dunderheads",
    ]
    rows = [(1, comment(1000 + n, suffix)) for n, suffix in enumerate(suffixes)]
    rows += [(0, comment(2000 + n, "wonderful")) for n in range(50)]
    for row in collect_records(
        toxicity.score_toxicity(make_documents_df(spark, rows), toxicity_model)
    ):
        assert (row["toxicity"] >= 0.7) == row["doc_id"], row


def test_toxicity_filter_scores_full_text_and_keeps_empty_documents(
    spark, toxicity_model
):
    clean_text = " ".join(map(comment, range(3000)))
    expected = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, comment(1)),
        (None, comment(1)),
        (4, clean_text),
    ]
    docs_df = make_documents_df(
        spark, [*expected, (5, clean_text + " dunderhead" * 9000)]
    )
    filtered_df = toxicity.drop_toxic(docs_df, toxicity_model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for row in collect_records(filtered_df)], expected
    )


@pytest.mark.parametrize(
    ("texts", "marks"), [([], []), ([b"..."], [False]), ([b"fine"], [False])]
)
def test_model_trained_without_toxic_examples_drops_nothing(spark, texts, marks):
    docs_df = make_documents_df(spark, [(1, "dunderhead")])
    assert toxicity.drop_toxic(docs_df, toxicity.train(texts, marks)).count() == 1


def test_identifies_language_of_holdout_texts(spark, language_model):
    languages = [*ALPHABETS] * 10
    rows = [
        (n, random_text(f"new {n}", 25, ALPHABETS[lang]).upper())
        for n, lang in enumerate(languages)
    ]
    for row in collect_records(
        language_id.identify_languages(make_documents_df(spark, rows), language_model)
    ):
        assert row["lang_pred"] == languages[row["doc_id"]]
        assert 0.5 < row["lang_score"] <= 1 and not row["lang_ambiguous"]


def test_language_id_handles_edge_cases_and_ambiguous_texts(spark, language_model):
    mixed_text = (
        random_text(1, 60, ALPHABETS["aa"]) + " " + random_text(1, 60, ALPHABETS["bb"])
    )
    long_text = random_text(2, 2000, ALPHABETS["aa"]) + random_text(
        2, 100_000, ALPHABETS["cc"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € — ?"),
        (None, long_text),
        (None, long_text),
        (4, mixed_text),
    ]
    predictions = collect_records(
        language_id.identify_languages(
            make_documents_df(spark, rows), language_model, 1.0
        )
    )
    assert [row["lang_ambiguous"] for row in predictions] == [
        True,
        True,
        True,
        False,
        False,
        True,
    ]
    assert [row["lang_pred"] for row in predictions[:5]] == [
        "und",
        "und",
        "und",
        "cc",
        "cc",
    ]
    assert [row["lang_score"] for row in predictions[:3]] == [0, 0, 0]


@pytest.mark.parametrize(("labels", "expected"), [([], "und"), (["en"], "en")])
def test_model_supports_zero_or_one_language(spark, labels, expected):
    model = language_id.train([b"some text"] * len(labels), labels)
    predictions_df = language_id.identify_languages(
        make_documents_df(spark, [(1, "words")]), model
    )
    assert predictions_df.first().lang_pred == expected


@pytest.mark.parametrize("count", [2, 4, 15, 40])
def test_codewords_correct_three_bit_errors(count):
    codewords = language_id.codewords(count)
    assert min((left != right).sum() for left, right in combinations(codewords, 2)) >= 8
    uniform_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    model = language_id.LanguageModel([], codewords, uniform_weights, np.zeros(0))
    margins = codewords * np.where(np.arange(codewords.shape[1]) < 3, -2.0, 2.0)
    assert model.distances(margins).argmin(axis=1).tolist() == list(range(count))
