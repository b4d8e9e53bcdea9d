"""Numpy building blocks for the work that tasks do on batches of texts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size, so that the arrays made per byte stay in cache.
_CHUNK_BYTES = 1 << 17
# A text weighs at least this much in a chunk, which bounds the arrays made per text.
_TEXT_OVERHEAD = 256

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# For ``bytes.translate``: lower-cases A-Z and blanks all other ASCII that is not a letter or digit.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each unsigned 64-bit value."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A hash of each pair of a hash and a number."""
    return mix64(hashes * GOLDEN_GAMMA + numbers.astype(np.uint64, copy=False))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` items of each owner ``i``: every item's owner, and its number from 0."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row starts a run of rows that are equal in all ``columns``."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the length of each run of rows that are equal in all ``columns``."""
    firsts = np.flatnonzero(mark_run_starts(*columns))
    return firsts, np.diff(firsts, append=len(columns[0]))


def get_lengths(items: Sequence) -> np.ndarray:
    """The length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Arrow lists that take ``counts[i]`` consecutive ``values`` each."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values
    )


def iter_text_chunks(
    texts: pa.Array, size: int = _CHUNK_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive whole texts in chunks of about ``size`` bytes, each with its first index."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _TEXT_OVERHEAD
    )
    for first, count in zip(*find_runs(ends // size), strict=True):
        yield int(first), texts.slice(first, count).to_pylist()


def sliding_uint64(data: bytes) -> np.ndarray:
    """For each position, the eight bytes from there as one little-endian number; zeros pad."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,)).copy()


def hash_ngrams(eights: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Hash the first ``size`` of each `eight_bytes` into one of ``2**bits`` buckets."""
    grams = eights & np.uint64((1 << 8 * size) - 1)
    grams *= GOLDEN_GAMMA
    grams >>= np.uint64(64 - bits)
    return grams.view(np.int64)


def folded(text: bytes) -> bytes:
    """The text in lower case, with blanks for ASCII punctuation and white space."""
    return (
        text.decode(errors="replace").lower().encode().translate(WORD_TRANSLATION_TABLE)
    )
