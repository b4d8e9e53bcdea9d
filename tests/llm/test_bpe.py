"""Tests for the backtracking BPE encoder: parity with tiktoken and lossless round trips."""

import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmart.llm import bpe
from barmart.llm.recipes import load_standard_vocabulary
from tests.compare import assert_rows_equal
from tests.llm.brute_force import merging_encoder
from tests.llm.corpus import make_documents_df, random_text, collect_records, table

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def backtracking_encoder(vocabulary: bpe.Vocabulary):
    encoder = bpe.BacktrackingEncoder(vocabulary.ranks, vocabulary.pattern)
    return lambda text: np.frombuffer(encoder.encode(text), np.int32).tolist()


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return backtracking_encoder(vocabulary), merging_encoder(vocabulary)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from("etan 's\n.0="))
)
def test_token_ids_match_tiktoken_for_arbitrary_text(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == reference_encode(text)


@pytest.mark.parametrize("neighbour", ["a", "1", "!"])
def test_pretokenisation_matches_tiktoken_for_every_code_point(neighbour):
    # The neighbour merges with any following byte unless the pre-tokenisation pattern splits them.
    ranks = BYTE_VOCAB | {
        neighbour.encode() + byte: 256 + rank for byte, rank in BYTE_VOCAB.items()
    }
    encode, reference_encode = (
        factory(bpe.Vocabulary(ranks))
        for factory in (backtracking_encoder, merging_encoder)
    )
    for block_start in [*range(0, 0xD800, 256), *range(0xE000, 0x110000, 256)]:
        text = "".join(
            f"{neighbour}{chr(code_point)}\n"
            for code_point in range(block_start, block_start + 256)
        )
        assert encode(text) == reference_encode(text), hex(block_start)


@pytest.mark.parametrize("seed", range(30))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = (bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25))
    ranks = BYTE_VOCAB | {
        token: 256 + n for n, token in enumerate(dict.fromkeys(tokens))
    }
    encode, reference_encode = (
        factory(bpe.Vocabulary(ranks))
        for factory in (backtracking_encoder, merging_encoder)
    )
    for size in range(60):
        text = "".join(rng.choices("ab", k=size))
        assert encode(text) == reference_encode(text)


def test_cache_memory_is_bounded_for_long_pieces(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 200)
    encode = backtracking_encoder(bpe.Vocabulary(BYTE_VOCAB))
    tracemalloc.start()
    try:
        for size in range(2000, 2060):
            assert encode("a" * size) == [ord("a")] * size
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert allocated_bytes < 200_000


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "naïve 😀\0\r\n",
        "a" * 50_001,
        random_text("long", 20_000),
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (None, "twice"), (None, "twice")]
    )
    records = collect_records(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
    assert len(records) == len(texts) + 2
    reference_encode = merging_encoder(vocabulary)
    for row in records:
        assert row["token_ids"] == reference_encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_only_invalid_utf8_fails_verification(spark):
    # The last text is deliberately invalid UTF-8.
    docs_df = table(spark, [(None,), (b"hi",), (b"\xff",)], "text binary")
    result_df = bpe.encode_and_verify(docs_df, bpe.Vocabulary(BYTE_VOCAB)).drop("text")
    assert_rows_equal(
        result_df, [([], True), ([104, 105], True), ([0xEF, 0xBF, 0xBD], False)]
    )


def test_unknown_ids_decode_to_null(spark):
    cases = [([104, 105], b"hi"), ([], b""), (None, None), ([104, None], None)]
    cases += [([-1], None), ([256], None), ([9999], None)]
    tokens_df = table(spark, [case[:1] for case in cases], "token_ids array<int>")
    assert_rows_equal(bpe.decode(tokens_df, bpe.Vocabulary(BYTE_VOCAB)), cases)


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
