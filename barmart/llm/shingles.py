"""Represent texts as bags (multisets) of hashed word shingles."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import xxhash

from barmart.llm.arrays import (
    GOLDEN_GAMMA,
    combine,
    expand_counts,
    get_lengths,
    find_runs,
    mix64,
)
from barmart.llm.dart_minhash import WeightedSets


class ShingleBags:
    """The ``width``-word shingles of each text, sorted by hash and including duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``width`` words, including an empty text, is padded to a single shingle.
    """

    def __init__(self, texts: Sequence[bytes], width: int):
        word_lists = [text.lower().split() for text in texts]
        for words in word_lists:
            words.extend([b""] * (width - len(words)))
        lengths = get_lengths(word_lists)
        hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(word_lists))
        words = np.fromiter(hashes, np.uint64, lengths.sum())
        rolling_hashes = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA + words[i : i + len(rolling_hashes)]
            )

        self.sizes = lengths - width + 1
        self._owners, offsets = expand_counts(self.sizes)
        self._hashes = mix64(
            rolling_hashes[(np.cumsum(lengths) - lengths)[self._owners] + offsets]
        )
        self._by_text = np.split(self._hashes, np.cumsum(self.sizes)[:-1])
        for shingle_hashes in self._by_text:
            shingle_hashes.sort()

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each bag."""
        return [
            xxhash.xxh3_128_digest(shingle_hashes) for shingle_hashes in self._by_text
        ]

    def weighted(self) -> WeightedSets:
        """Return each text's distinct shingles, weighted by their count in that text."""
        run_starts, counts = find_runs(self._owners, self._hashes)
        return WeightedSets(self._owners[run_starts], self._hashes[run_starts], counts)

    def tokens(self) -> np.ndarray:
        """Return one token per occurrence, so Jaccard on tokens equals weighted Jaccard on shingles."""
        _, occurrence_index = expand_counts(find_runs(self._owners, self._hashes)[1])
        return combine(self._hashes, occurrence_index).view(np.int64)
