"""Sort buckets of suffixes using a difference-cover sample.

For any two positions, some shift smaller than the period moves both onto the cover. Once the sampled
suffixes are ranked, two suffixes that match for one period can be compared with one rank lookup each,
regardless of the length of their common prefix. Any subset of the suffixes can then be sorted
independently. See Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007).
"""

import numpy as np

from barmart.llm.arrays import sliding_uint64

# Every residue modulo the period is the difference of two members of the cover.
COVER_PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)


def _build_shift_table() -> np.ndarray:
    """Build a lookup table of the smallest shift that moves each pair of residues onto the cover."""
    residues = np.arange(COVER_PERIOD)
    in_cover = np.isin((residues[:, None] + residues) % COVER_PERIOD, DIFFERENCE_COVER)
    return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2).astype(np.uint8)


_SHIFTS = _build_shift_table()


class _PartialOrder:
    """Partially sorted positions, grouped into runs of ties; ``heads`` marks the start of each run."""

    def __init__(self, positions: np.ndarray, is_run_start: np.ndarray):
        self.positions = positions.copy()
        self.heads = np.append(is_run_start, True)
        self.tied = np.flatnonzero(~(self.heads[:-1] & self.heads[1:]))

    def refine(self, keys: np.ndarray) -> None:
        """Sort and split each run by ``keys``, which holds one key per index in `tied`."""
        is_run_start = self.heads[self.tied]
        key_changes = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_run_start[1:])
        if not len(key_changes):
            return
        run_ids = np.cumsum(is_run_start)
        needs_sort = np.zeros(run_ids[-1] + 1, bool)
        needs_sort[run_ids[key_changes]] = True
        to_sort = np.flatnonzero(needs_sort[run_ids])
        key_order = to_sort[np.argsort(keys[to_sort])]
        order = key_order[
            np.sort(run_ids[key_order] << 32 | np.arange(len(key_order))) & 0xFFFFFFFF
        ]
        indices, keys = self.tied[to_sort], keys[order]
        self.positions[indices] = self.positions[self.tied[order]]
        self.heads[indices[1:]] |= keys[1:] != keys[:-1]
        self.tied = self.tied[~(self.heads[self.tied] & self.heads[self.tied + 1])]

    def refine_by_one_period(self, words: np.ndarray) -> None:
        """Sort by the first `COVER_PERIOD` bytes, eight bytes at a time."""
        for offset in range(0, COVER_PERIOD, 8):
            self.refine(words[offset:][self.positions[self.tied]])


class SuffixSorter:
    """Sorts a block's suffixes using the ranks of its difference-cover sample (about 1/7 of them)."""

    def __init__(self, block: bytes):
        num_periods = len(block) // COVER_PERIOD + 2
        self._words = sliding_uint64(
            block.ljust((num_periods + 1) * COVER_PERIOD, b"\0")
        ).byteswap()
        self._ranks = self._rank_sample(num_periods)

    def _rank_sample(self, num_periods: int) -> np.ndarray:
        """Rank the sample by prefix doubling. Shifts by whole periods stay within the sample."""
        sample = (
            np.arange(num_periods)[:, None] * COVER_PERIOD + DIFFERENCE_COVER
        ).ravel()
        order = _PartialOrder(sample, sample == 0)
        order.refine_by_one_period(self._words)
        ranks = np.zeros(num_periods * COVER_PERIOD, np.int32)
        prefix_length = COVER_PERIOD
        while True:
            ranks[order.positions] = np.cumsum(order.heads[:-1])
            if not len(order.tied):
                return ranks
            shifted = order.positions[order.tied] + prefix_length
            # For positions past the end, the shorter suffix sorts first.
            order.refine(
                np.where(
                    shifted < len(ranks), ranks.take(shifted, mode="clip"), -shifted
                )
            )
            prefix_length *= 2

    def sort(self, suffixes: np.ndarray, is_bucket_start: np.ndarray) -> np.ndarray:
        """Sort ``suffixes`` within each bucket; ``is_bucket_start`` marks each bucket's first suffix."""
        order = _PartialOrder(suffixes, is_bucket_start)
        order.refine_by_one_period(self._words)
        rng = np.random.default_rng(0)
        while len(order.tied):
            # Apply one quicksort partitioning step to all remaining runs of ties at once.
            tied = order.positions[order.tied]
            is_run_start = order.heads[order.tied]
            run_starts = np.flatnonzero(is_run_start)
            sizes = np.diff(run_starts, append=len(tied))
            order.refine(
                self._compare(
                    tied, tied[run_starts + rng.integers(sizes)].repeat(sizes)
                )
            )
        return order.positions

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs whose first `COVER_PERIOD` bytes match, returning -1, 0 or 1."""
        shifts = _SHIFTS[left % COVER_PERIOD, right % COVER_PERIOD]
        return np.sign(self._ranks[left + shifts] - self._ranks[right + shifts])

    def agreeing_neighbours(
        self, sorted_suffixes: np.ndarray, length: int
    ) -> np.ndarray:
        """Return indices in ``sorted_suffixes`` whose first ``length`` bytes match the next suffix."""
        indices = np.arange(len(sorted_suffixes) - 1)
        left = sorted_suffixes[:-1]
        right = sorted_suffixes[1:]
        for offset in range(0, length, 8):
            words = self._words[offset:]
            excess_bits = np.uint64(8 * max(offset + 8 - length, 0))
            is_match = (words[left] ^ words[right]) >> excess_bits == 0
            indices = indices[is_match]
            left = left[is_match]
            right = right[is_match]
        return indices
