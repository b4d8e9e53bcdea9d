"""Partition the suffixes of a corpus into buckets and find duplicates within each bucket.

A suffix's *window* is its first ``length`` bytes, and its bucket key is the window's *anchor*
(minimizer): the substring whose leading bytes have the smallest hash. Equal windows therefore share
a bucket. Consecutive suffixes usually do too, so they are shuffled as one *segment* of text instead
of one row each.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barmart.llm.arrays import (
    sliding_uint64,
    expand_counts,
    get_lengths,
    hash_ngrams,
    mark_run_starts,
    find_runs,
    iter_text_chunks,
)
from barmart.llm.suffix_sort import SuffixSorter

ANCHOR_SCHEMA = "id long, tag long, start long, anchor long, occurrences long"
SEGMENT_SCHEMA = "id long, tag long, start long, anchor long, data binary"
RANGE_SCHEMA = "id long, tag long, start long, stop long"

# Approximate cap on suffixes per segment, needed because the anchor never changes in periodic text.
_SEGMENT_SUFFIXES = 512
# Buckets are sorted in blocks of about this size.
_BLOCK_BYTES = 1 << 19


class _Segments(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_into_segments(
    texts: list[bytes], length: int, anchor_size: int
) -> _Segments:
    data, sizes = b"".join(texts), get_lengths(texts)
    text_offsets = np.cumsum(sizes) - sizes
    keys = hash_ngrams(sliding_uint64(data), min(anchor_size, 8), 31)
    keys <<= 32
    keys |= np.arange(len(keys))
    min_keys = _sliding_minimum(keys, length - anchor_size + 1)

    # Find runs of windows that share an anchor occurrence and lie within a single text.
    is_run_start = mark_run_starts(min_keys)
    is_run_start[text_offsets[sizes >= length]] = True
    run_starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(text_offsets, run_starts, side="right") - 1
    run_stops = np.minimum(
        np.append(run_starts, len(min_keys))[1:],
        (text_offsets + sizes - length + 1)[text_idx],
    )
    run_starts, run_stops, text_idx = (
        values[run_starts < run_stops] for values in (run_starts, run_stops, text_idx)
    )
    anchor_offsets = (min_keys[run_starts] & 0xFFFFFFFF).tolist()
    hashes = (
        xxhash.xxh3_64_intdigest(data[idx : idx + anchor_size])
        for idx in anchor_offsets
    )
    anchor = np.fromiter(hashes, np.uint64, len(anchor_offsets)).view(np.int64)

    start = run_starts - text_offsets[text_idx]
    stop = run_stops - text_offsets[text_idx] + length - 1
    idx, count = find_runs(text_idx, anchor, start // _SEGMENT_SUFFIXES)
    return _Segments(
        text_idx[idx], start[idx], stop[idx + count - 1], anchor[idx], count
    )


def _build_record_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    """Take ``id`` and ``tag`` from ``batch`` at ``row_indices`` and append ``columns``."""
    keys = {name: batch[name].take(row_indices) for name in ("id", "tag")}
    return pa.RecordBatch.from_pydict(keys | columns)


class SuffixBucketer(NamedTuple):
    """``mapInArrow`` functions that bucket ``length``-byte windows by ``anchor_size``-byte anchors."""

    length: int
    anchor_size: int

    def list_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per segment with its anchor's count in that segment, omitting the text."""
        for batch in batches:
            for offset, texts in iter_text_chunks(batch["data"]):
                text_idx, start, _, anchor, occurrences = _split_into_segments(
                    texts, *self
                )
                yield _build_record_batch(
                    batch,
                    offset + text_idx,
                    start=start,
                    anchor=anchor,
                    occurrences=occurrences,
                )

    def cut_segments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per segment with its bytes, skipping start offsets listed in ``lonely``."""
        for batch in batches:
            for offset, texts in iter_text_chunks(batch["data"]):
                segments, singletons = _split_into_segments(texts, *self), batch[
                    "lonely"
                ].slice(offset, len(texts))
                singleton_rows, _ = expand_counts(
                    pc.list_value_length(singletons).fill_null(0).to_numpy()
                )
                singleton_keys = singleton_rows << 32 | singletons.flatten().to_numpy()
                is_shared = ~np.isin(
                    segments.text << 32 | segments.start, singleton_keys
                )
                text_idx, start, stop, anchor, _ = (
                    values[is_shared] for values in segments
                )
                bounds = zip(
                    text_idx.tolist(), start.tolist(), stop.tolist(), strict=True
                )
                data = pa.array(
                    [texts[row][begin:end] for row, begin, end in bounds], pa.binary()
                )
                yield _build_record_batch(
                    batch, offset + text_idx, start=start, anchor=anchor, data=data
                )

    def sort_buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the byte ranges of duplicate windows. Input segments must be sorted by anchor."""
        for block in _iter_bucket_blocks(batches):
            yield _find_duplicate_ranges(block, self.length)


def _iter_bucket_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted segments into blocks without splitting any bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bucket_starts, _ = find_runs(batch["anchor"].to_numpy())
        end_offsets = np.cumsum(
            pc.binary_length(batch["data"]).to_numpy(), dtype=np.int64
        )
        splits = bucket_starts[
            mark_run_starts(end_offsets[bucket_starts] // _BLOCK_BYTES)
        ].tolist()
        blocks = [
            batch[start:stop]
            for start, stop in zip(splits, [*splits[1:], None], strict=False)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _find_duplicate_ranges(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find duplicate ranges by sorting the suffixes of distinct segments and comparing neighbours."""
    encoded = block["data"].dictionary_encode()
    segments = encoded.dictionary.to_pylist()
    row_to_segment = encoded.indices.to_numpy()
    _, first_rows, segment_counts = np.unique(
        row_to_segment, return_index=True, return_counts=True
    )
    sizes = get_lengths(segments)
    segment_starts = np.cumsum(sizes) - sizes
    segment_idx, offset = expand_counts(sizes - length + 1)
    suffixes = segment_starts[segment_idx] + offset

    sorter = SuffixSorter(b"".join(segments))
    sorted_suffixes = sorter.sort(
        suffixes, mark_run_starts(block["anchor"].to_numpy()[first_rows][segment_idx])
    )
    match_idx = sorter.agreeing_neighbours(sorted_suffixes, length)
    has_match = np.zeros(sizes.sum(), bool)
    has_match[sorted_suffixes[match_idx]] = has_match[
        sorted_suffixes[match_idx + 1]
    ] = True
    is_duplicate = has_match[suffixes] | (segment_counts > 1)[segment_idx]

    run_starts, run_lengths = find_runs(segment_idx, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    runs_per_segment = np.bincount(segment_idx[run_starts], minlength=len(segments))
    row_idx, run_offset = expand_counts(runs_per_segment[row_to_segment])
    run_idx = (np.cumsum(runs_per_segment) - runs_per_segment)[
        row_to_segment[row_idx]
    ] + run_offset
    start = block["start"].to_numpy()[row_idx] + offset[run_starts[run_idx]]
    return _build_record_batch(
        block, row_idx, start=start, stop=start + run_lengths[run_idx] + length - 1
    )
