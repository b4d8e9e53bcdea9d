"""Simple, slow reference implementations used to verify the corpus operators."""

from collections import Counter
from collections.abc import Callable
from itertools import combinations, groupby

import numpy as np
import tiktoken

from barmart.llm.bpe import Vocabulary


def remove_repeated_substrings(
    texts: list[str | None], min_length: int
) -> list[tuple[bytes, list]]:
    """Return each text's retained bytes and removed ranges by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded, windows, strict=True):
        removal_mask = np.zeros(len(data), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[start : start + min_length] = True
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        results.append(
            (
                retained_bytes,
                [{"start": span[0], "stop": span[-1] + 1} for span in spans],
            )
        )
    return results


def _count_shingles(text: str | None) -> Counter:
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def label_near_duplicates(texts: list[str]) -> list[int]:
    """Label each text with the lowest index in its near-duplicate cluster, comparing all pairs."""
    shingles, labels = [_count_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and not shingles[i].keys().isdisjoint(shingles[j]):
            intersection = shingles[i] & shingles[j]
            union = shingles[i] | shingles[j]
            if 5 * intersection.total() >= 4 * union.total():
                min_label, max_label = sorted([labels[i], labels[j]])
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


def merging_encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """Return a tiktoken reference encoder that applies every BPE merge."""
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary
