"""Toxicity scoring with a bag-of-subwords classifier.

Each text is represented by the mean of its word and character n-gram embeddings, which feeds a
linear softmax classifier; see Joulin et al., "Bag of Tricks for Efficient Text Classification"
(EACL 2017). A misspelt insult shares most of its n-grams with the correct spelling, so it scores
high even when it is out of vocabulary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from barmart.llm.arrays import (
    sliding_uint64,
    expand_counts,
    folded,
    get_lengths,
    hash_ngrams,
    find_runs,
    iter_text_chunks,
)
from barmart.llm.frames import pack_rows, unpack_rows, to_utf8_bytes
from barmart.llm.sampling import collect_labelled_sample

# N-gram sizes in bytes, including the spaces that mark word boundaries.
_NGRAM_SIZES = (4, 5, 6)
_BUCKET_BITS = 20
_EMBEDDING_DIM = 4
# Large enough for most words to repeat within a chunk, small enough to bound memory usage.
_CHUNK_BYTES = 4 << 20

_EPOCHS = 80
_EMBEDDING_LEARNING_RATE = 1.0
_OUTPUT_LEARNING_RATE = 0.2
_OUTPUT_WEIGHT_DECAY = 1e-3
# The L1 penalty on an embedding, relative to the sampling noise of its gradient.
_L1_PENALTY = 0.01
# Absolute log-odds at which a subword's L1 penalty is halved in the second half of training.
_L1_LOG_ODDS_SCALE = 50


class SubwordBags:
    """Sparse matrix for mean-pooling subwords per text, factored as texts x words x subwords.

    Each distinct word is split into subwords only once, regardless of its frequency.
    """

    def __init__(self, texts: Sequence[bytes]):
        vocabulary, self._text, self._word, counts = _count_words(texts)
        # Release Arrow's pooled memory, which it would otherwise retain and NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        self._per_word, buckets = _hash_subwords(vocabulary)
        used_mask = np.zeros(1 << _BUCKET_BITS, bool)
        used_mask[buckets] = True
        self.buckets = np.flatnonzero(used_mask)
        self._subword = (np.cumsum(used_mask, dtype=np.int32) - 1)[buckets]
        self.sizes = np.bincount(
            self._text, counts * self._per_word[self._word], len(texts)
        )
        self._share = counts / np.maximum(self.sizes, 1)[self._text]

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean subword value per text, given one value for each of `buckets`."""
        word_offsets = np.cumsum(self._per_word) - self._per_word
        word_sums = np.add.reduceat(bucket_values[self._subword], word_offsets)
        return np.bincount(
            self._text, word_sums[self._word] * self._share, len(self.sizes)
        )

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Apply the transpose of `average`, distributing each text's value over its subwords."""
        per_word = np.bincount(self._word, per_text[self._text] * self._share).astype(
            np.float32
        )
        per_bucket = np.zeros(len(self.buckets), np.float32)
        np.add.at(per_bucket, self._subword, per_word.repeat(self._per_word))
        return per_bucket


def _count_words(
    texts: Sequence[bytes],
) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and the sparse word counts as text indices, word indices and counts."""
    tokens = pc.ascii_split_whitespace(pa.array(map(folded, texts), pa.large_string()))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_pylist()
    pairs = (np.arange(len(texts)) << 32).repeat(pc.list_value_length(tokens))
    pairs |= encoded.indices.to_numpy()
    pairs.sort()
    run_starts, counts = find_runs(pairs)
    text_idx = pairs[run_starts] >> 32
    word_idx = pairs[run_starts] & 0xFFFFFFFF
    # Zero the counts of empty tokens, which splitting leaves at either end of a text.
    return (
        vocabulary,
        text_idx,
        word_idx,
        counts * (get_lengths(vocabulary) > 0)[word_idx],
    )


def _hash_subwords(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return subword counts per word (including the word itself) and hash buckets in word order."""
    lengths = get_lengths(words)
    word_starts = np.cumsum(lengths + 1) - (lengths + 1)
    byte_windows = sliding_uint64(b" ".join([b"", *words, b""]))
    ngram_counts = {size: np.maximum(lengths + 3 - size, 0) for size in _NGRAM_SIZES}
    n_subwords = 1 + sum(ngram_counts.values())
    buckets = np.empty(n_subwords.sum(), np.int32)
    offsets = np.cumsum(n_subwords) - n_subwords
    word_hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words))
    buckets[offsets] = word_hashes >> (32 - _BUCKET_BITS)
    for size, counts in ngram_counts.items():
        word_idx, positions = expand_counts(counts)
        hashes = hash_ngrams(
            byte_windows[word_starts[word_idx] + positions], size, _BUCKET_BITS
        )
        buckets[offsets[word_idx] + 1 + positions] = hashes
        offsets += counts
    return n_subwords, buckets


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings, plus output weights and biases for the clean and toxic classes."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return the per-subword log-odds of the toxic class and the intercept.

        Mean pooling commutes with the linear layer, so these are sufficient for scoring.
        """
        weight_diff = self.output[:, 1] - self.output[:, 0]
        return self.embeddings @ weight_diff, float(self.bias[1] - self.bias[0])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to the positive-class probability of a two-class softmax."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class _Adam:
    """In-place Adam optimiser for one array, with optional L1 soft thresholding after each step."""

    def __init__(self, params: np.ndarray, learning_rate: float):
        self._values = params
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(self, gradient: np.ndarray, penalty: np.ndarray | float = 0.0) -> None:
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.05 * (gradient * gradient - self._square)
        step_size = self._rate / (
            np.sqrt(self._square / (1 - 0.95**self._steps)) + penalty + 1e-12
        )
        self._values -= step_size * self._mean / (1 - 0.8**self._steps)
        self._values -= np.clip(self._values, -step_size * penalty, step_size * penalty)


def train(texts: Sequence[bytes], labels: Sequence[bool]) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with cross-entropy loss.

    Toxicity depends on a few words, so an L1 penalty keeps the embeddings sparse and prevents
    overfitting to rare words. The penalty is later relaxed for subwords with large log-odds, since
    shrinking those would leave mildly toxic texts below any useful threshold. Class weights are
    balanced, so scores are comparable regardless of class imbalance. With no training texts, the
    model always predicts 0.5.
    """
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    output = (
        np.random.default_rng(0).normal(size=(_EMBEDDING_DIM, 2)).astype(np.float32)
    )
    bias = np.zeros(2, np.float32)
    if texts:
        bags = SubwordBags(texts)
        targets = np.asarray(labels, float)
        compact_model = ToxicityModel(embeddings[bags.buckets], output, bias)
        _train_model(compact_model, bags, targets)
        embeddings[bags.buckets] = compact_model.embeddings
    return ToxicityModel(embeddings, output, bias)


def _train_model(model: ToxicityModel, bags: SubwordBags, targets: np.ndarray) -> None:
    n_samples = len(targets)
    _, class_idx, class_counts = np.unique(
        targets, return_inverse=True, return_counts=True
    )
    sample_weights = 1 / (len(class_counts) * class_counts[class_idx])
    frequency = bags.spread(np.full(n_samples, 1 / n_samples))
    penalty = base_penalty = _L1_PENALTY * np.sqrt((frequency + 1e-6) / n_samples)
    signs = np.array([-1, 1], np.float32)
    embedding_opt = _Adam(model.embeddings, _EMBEDDING_LEARNING_RATE)
    output_opt = _Adam(model.output, _OUTPUT_LEARNING_RATE)
    bias_opt = _Adam(model.bias, _OUTPUT_LEARNING_RATE)
    for epoch in range(_EPOCHS):
        subword_logits, intercept = model.log_odds()
        if 2 * epoch >= _EPOCHS:
            penalty = base_penalty / (1 + abs(subword_logits) / _L1_LOG_ODDS_SCALE)
        errors = (
            _sigmoid(bags.average(subword_logits) + intercept) - targets
        ) * sample_weights
        grad = bags.spread(errors)
        weight_diff = model.output @ signs
        output_opt.step(
            np.outer(grad @ model.embeddings, signs)
            + _OUTPUT_WEIGHT_DECAY * model.output
        )
        embedding_opt.step(
            np.outer(grad, weight_diff), np.outer(penalty, abs(weight_diff))
        )
        bias_opt.step(errors.sum() * signs)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 5000, max_bytes: int = 20 << 20
) -> ToxicityModel:
    """Train on a class-balanced sample of full texts, capped at ``max_rows`` and ``max_bytes``.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are ignored, and
    a document with conflicting labels counts towards both classes.
    """
    boolean_labels = labels.selectExpr("doc_id", "CAST(toxic AS BOOLEAN) AS label")
    return train(*collect_labelled_sample(docs, boolean_labels, max_rows, max_bytes))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, based only on the full ``text``, without a shuffle.

    Texts that are null, empty or contain no words score 0.
    """
    broadcast_log_odds = docs.sparkSession.sparkContext.broadcast(model.log_odds())

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        subword_logits, intercept = broadcast_log_odds.value
        scores = np.zeros(len(texts))
        for start, chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            bags = SubwordBags(chunk)
            probabilities = _sigmoid(
                bags.average(subword_logits[bags.buckets]) + intercept
            )
            scores[start : start + len(chunk)] = np.where(
                bags.sizes > 0, probabilities, 0
            )
        return pa.array(scores)

    return docs.withColumn("toxicity", predict_toxicity(to_utf8_bytes()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(pack_rows(docs, text=col("text")), model)
    return unpack_rows(scored.filter(col("toxicity") < threshold))
