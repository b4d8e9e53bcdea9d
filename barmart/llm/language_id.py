"""Language identification using error-correcting output codes.

Every language has a codeword of +1 and -1 bits. One logistic classifier over byte n-grams predicts
each bit, and decoding picks the nearest codeword, which tolerates a few bit errors. Distances are
loss-weighted: each bit is weighted by its classifier's accuracy on that language; see Escalera et
al., "On the Decoding Process in Ternary Error-Correcting Output Codes" (TPAMI 2010).
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from barmart.llm.arrays import sliding_uint64, folded, hash_ngrams
from barmart.llm.frames import to_utf8_bytes, with_struct_fields
from barmart.llm.sampling import collect_labelled_sample

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3, 4)
_BUCKET_BITS = 14
# Codewords of this order differ in 8 of 15 bits, so up to three bit errors are corrected.
_MIN_CODE_ORDER = 16
_MIN_EPOCHS = 3
_MIN_STEPS = 4000
_LEARNING_RATE = 0.5


class LanguageModel(NamedTuple):
    """A codeword and per-bit decoding weights for each language, and n-gram weights per bit."""

    languages: list[str]
    codewords: np.ndarray
    bit_shares: np.ndarray
    weights: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss under each codeword as a texts x languages matrix."""
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_unset = np.logaddexp(0, margins)
        is_set = self.codewords > 0
        return (
            loss_if_set @ (self.bit_shares * is_set).T
            + loss_if_unset @ (self.bit_shares * ~is_set).T
        )


def codewords(num_classes: int) -> np.ndarray:
    """Return ``num_classes`` rows of a Hadamard matrix, with constant columns dropped."""
    hadamard = np.ones((1, 1), np.int8)
    while len(hadamard) < max(_MIN_CODE_ORDER, num_classes + 1):
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    # Take the independent rows first, so a small set of languages gets every possible binary split.
    rows = hadamard[sorted(range(1, len(hadamard)), key=int.bit_count)[:num_classes]]
    return rows[:, (rows != rows[:1]).any(axis=0)]


def _extract_ngram_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector of n-gram buckets and the square roots of their frequencies."""
    windows = sliding_uint64(b" " + folded(text) + b" ")
    ngrams = np.concatenate(
        [hash_ngrams(windows, size, _BUCKET_BITS) for size in _NGRAM_SIZES]
    )
    counts = np.bincount(ngrams)
    buckets = np.flatnonzero(counts > 0)
    return buckets.astype(np.int32), np.sqrt(
        counts[buckets] / len(ngrams), dtype=np.float32
    )


def _compute_margins(features: Iterable[tuple], weights: np.ndarray) -> np.ndarray:
    margins = [values @ weights.take(buckets, axis=0) for buckets, values in features]
    return np.array(margins, float).reshape(len(margins), weights.shape[1])


def train(texts: Sequence[bytes], labels: Sequence[str]) -> LanguageModel:
    """Fit the bit classifiers with Adagrad, then weight them by per-language training accuracy."""
    languages, classes = np.unique(np.array(labels, object), return_inverse=True)
    codebook = codewords(len(languages))
    features = [_extract_ngram_features(text) for text in texts]
    weights = np.zeros((1 << _BUCKET_BITS, codebook.shape[1]), np.float32)
    squared_gradient_sums = np.full_like(weights, 1e-4)
    permutation = np.random.default_rng(0).permutation
    for _ in range(max(_MIN_EPOCHS, _MIN_STEPS // len(texts)) if texts else 0):
        for row in permutation(len(texts)):
            (buckets, values), bits = features[row], codebook[classes[row]]
            gradient = np.outer(values, np.tanh(values @ weights[buckets] / 2) - bits)
            squared_gradient_sums[buckets] += gradient * gradient
            weights[buckets] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sums[buckets])
            )

    num_correct = np.ones(codebook.shape)
    np.add.at(
        num_correct,
        classes,
        _compute_margins(features, weights) * codebook[classes] > 0,
    )
    return LanguageModel(
        list(languages),
        codebook,
        num_correct / num_correct.sum(axis=1, keepdims=True),
        weights,
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def fit_language_model(
    docs: DataFrame, max_rows: int = 3000, max_bytes: int = 12 << 20
) -> LanguageModel:
    """Train on full texts sampled evenly by ``lang``, up to ``max_rows`` and ``max_bytes``.

    Rows with a null ``lang`` or ``doc_id``, and texts with no letters, are excluded. Texts that
    share an id each keep their own ``lang`` label.
    """
    labelled = docs.selectExpr("doc_id", "text", "lang AS label")
    eligible = labelled.filter(_has_letter())
    return train(
        *collect_labelled_sample(
            eligible, labelled, max_rows, max_bytes, on=["doc_id", "label"]
        )
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous`` from the full ``text``.

    A text is ambiguous if the distances to its two nearest codewords differ by less than
    ``min_gap``; ties go to the first language in code point order. If the text is null or has no
    letters, or the model has no languages, the result is `UNDETERMINED`, ambiguous, with score 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang_pred string, lang_score double, lang_ambiguous boolean")
    def predict_language(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        model = LanguageModel(*broadcast_model.value)
        distances = model.distances(
            _compute_margins(
                map(_extract_ngram_features, texts.to_pylist()), model.weights
            )
        )
        is_valid = has_letter.to_numpy(zero_copy_only=False)
        return _predict_from_distances(model.languages, distances, is_valid, min_gap)

    return with_struct_fields(docs, predict_language(to_utf8_bytes(), _has_letter()))


def _predict_from_distances(
    languages: list[str], distances: np.ndarray, is_valid: np.ndarray, min_gap: float
) -> pa.StructArray:
    predictions = np.full(len(is_valid), UNDETERMINED, object)
    scores = np.zeros(len(is_valid))
    is_ambiguous = np.ones(len(is_valid), bool)
    if languages:
        gaps = distances[is_valid] - distances[is_valid].min(axis=1, keepdims=True)
        predictions[is_valid] = np.array(languages, object)[gaps.argmin(axis=1)]
        # Codewords differ in about half their bits, so twice the gap gives the pairwise log-odds.
        scores[is_valid] = 1 / np.exp(-2 * gaps).sum(axis=1)
        is_ambiguous[is_valid] = (gaps < min_gap).sum(axis=1) > 1
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), scores, is_ambiguous],
        ["lang_pred", "lang_score", "lang_ambiguous"],
    )
