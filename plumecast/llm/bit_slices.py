"""Find words at edit distance 1 using a bit-sliced position index, 64 candidates at a time.

The index stores a bitset over the vocabulary for each position and character. A query scans its characters and
tracks two kinds of bitsets: words that match exactly so far, and words that match with one edit. After an
insertion or deletion, the latter are matched against shifted positions (based on Wu and Manber, 1992).
"""

import numpy as np

from plumecast.llm.batches import (
    sizes_to_offsets,
    segment_ids,
    ranges,
    segment_sums,
    slices_by_weight,
)

_LANES_PER_BATCH = 2**16
_ONE, _ALL = np.uint64(1), np.uint64(2**64 - 1)


class PositionIndex:
    """An index of strings of length `width` (*short* strings) or `width + 1`. Each bitset is a row of 64-bit *lanes*.

    Strings flagged in `has_end_marker` count as one character longer, ending in a sentinel that is distinct from
    all regular characters.
    """

    def __init__(self, strings: list[str], has_end_marker: np.ndarray, width: int):
        self._width = width
        lengths = np.array([len(string) for string in strings])
        codes = (
            np.array(strings, f"U{width + 1}").view(np.uint32).reshape(-1, width + 1).T
        )
        alphabet, self._letters = np.unique(
            codes + (np.arange(width + 1)[:, None] < lengths), return_inverse=True
        )
        self._is_short = lengths + has_end_marker == width

        lanes, bit_positions = np.divmod(np.arange(len(strings)), 64)
        masks = _ONE << bit_positions.astype(np.uint64)
        self._slices = np.zeros((width + 1, len(alphabet), lanes[-1] + 1), np.uint64)
        np.bitwise_or.at(
            self._slices, (np.arange(width + 1)[:, None], self._letters, lanes), masks
        )
        self._short = np.zeros(lanes[-1] + 1, np.uint64)
        np.bitwise_or.at(self._short, lanes[self._is_short], masks[self._is_short])

    def neighbours(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each string's count of same-bucket neighbours at edit distance 1, and the first one's index or -1.

        Buckets are contiguous segments of the given `sizes`. A pair counts only if at least one string is short and
        they differ within the first `width` characters.
        """
        starts = sizes_to_offsets(sizes)[:-1].repeat(sizes)
        stops = sizes_to_offsets(sizes)[1:].repeat(sizes)
        lane_counts = np.where(
            stops - starts > 1, (stops - 1) // 64 - starts // 64 + 1, 0
        )
        counts = np.zeros(len(lane_counts), np.int64)
        first_indices = np.full(len(lane_counts), -1)
        for batch in slices_by_weight(lane_counts, _LANES_PER_BATCH):
            query_ids = batch.start + segment_ids(lane_counts[batch])
            lanes = ranges(starts[batch] // 64, lane_counts[batch])
            skip_low = np.maximum(starts[query_ids] - 64 * lanes, 0)
            skip_high = np.maximum(64 * (lanes + 1) - stops[query_ids], 0)
            bucket_mask = (_ALL << skip_low.astype(np.uint64)) & (
                _ALL >> skip_high.astype(np.uint64)
            )
            matches = self._one_edit_away(query_ids, lanes, bucket_mask)
            counts[batch] = segment_sums(np.bitwise_count(matches), lane_counts[batch])
            hits = np.flatnonzero(matches)
            hits = hits[np.diff(query_ids[hits], prepend=-1) > 0]
            first_indices[query_ids[hits]] = 64 * lanes[hits] + np.bitwise_count(
                ~matches[hits] & (matches[hits] - _ONE)
            )
        return counts, first_indices

    def _one_edit_away(
        self, query_ids: np.ndarray, lanes: np.ndarray, prefix_matches: np.ndarray
    ) -> np.ndarray:
        """Return bitsets of the candidates at edit distance 1 from each query.

        Edits are only considered at the first mismatch, which finds every pair and excludes self-matches.
        """
        substituted = inserted = deleted = np.zeros_like(prefix_matches)
        for pos in range(self._width):
            char = self._letters[pos, query_ids]
            next_char = self._letters[pos + 1, query_ids]
            char_matches = self._slices[pos][char, lanes]
            first_mismatches = prefix_matches & ~char_matches
            prefix_matches = prefix_matches & char_matches
            substituted = substituted & char_matches | first_mismatches
            inserted = (inserted | first_mismatches) & self._slices[pos + 1][
                char, lanes
            ]
            deleted = (deleted | first_mismatches) & self._slices[pos][next_char, lanes]
        short_mask = self._short[lanes]
        return np.where(
            self._is_short[query_ids],
            substituted & short_mask | inserted & ~short_mask,
            deleted & short_mask,
        )
