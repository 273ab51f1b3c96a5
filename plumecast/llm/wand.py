"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011), vectorized over queries."""

import numpy as np

from plumecast.llm.batches import sizes_to_offsets, segment_ids


class BlockMaxIndex:
    """Posting lists sorted by item and split into blocks that store their maximum impact.

    Terms and items are numbered from 0, and impacts are integers, so bounds and scores are exact.
    Every list ends with a sentinel posting past the last item, where exhausted cursors stop.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 32,
    ):
        term_count = int(terms.max(initial=-1)) + 1
        self._beyond = int(items.max(initial=-1)) + 1
        keys = np.concatenate(
            [self._key(terms, items), self._key(np.arange(term_count), self._beyond)]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.concatenate([impacts, np.zeros(term_count, np.int64)])[order]
        terms, self._items = np.divmod(self._keys, self._beyond + 1)

        self._firsts = sizes_to_offsets(np.bincount(terms, minlength=term_count))[:-1]
        self._term_max = np.maximum.reduceat(self._impacts, self._firsts)
        block_starts = np.flatnonzero(
            (np.arange(len(terms)) - self._firsts[terms]) % block_size == 0
        )
        block_ends = np.append(block_starts, len(terms))[1:] - 1
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_keys, self._block_last = (
            self._keys[block_ends],
            self._items[block_ends],
        )

    def _key(self, terms: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        return terms * (self._beyond + 1) + items

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, item, score) rows for all items that score at least `threshold`, which must be positive.

        `queries` and `terms` are parallel arrays of each query's distinct terms. All queries advance in lockstep.
        """
        hits = [np.zeros((0, 3), np.int64)]
        cursors = self._items[self._firsts[terms]]
        while len(queries):
            order = np.argsort(self._key(queries, cursors), kind="stable")
            queries = queries[order]
            terms = terms[order]
            cursors = cursors[order]
            starts = np.flatnonzero(np.diff(queries, prepend=-1))
            query_idx = segment_ids(np.diff(starts, append=len(queries)))

            # The pivot is the first item where the summed bounds of the cursors at or before it reach the threshold.
            bounds = sizes_to_offsets(self._term_max[terms])
            pivot_idx = np.minimum(
                np.searchsorted(bounds, bounds[starts] + threshold) - 1,
                len(cursors) - 1,
            )
            has_pivot = (query_idx[pivot_idx] == query_idx[starts]) & (
                bounds[pivot_idx + 1] - bounds[starts] >= threshold
            )
            pivot = np.where(has_pivot, cursors[pivot_idx], -1)
            leading = np.flatnonzero(cursors <= pivot[query_idx])
            leading_query = query_idx[leading]
            pivot_keys = self._key(terms[leading], pivot[leading_query])

            blocks = np.searchsorted(self._block_keys, pivot_keys)
            is_candidate = (
                np.bincount(leading_query, self._block_max[blocks], len(starts))
                >= threshold
            )
            should_score = is_candidate[leading_query]
            postings = np.searchsorted(self._keys, pivot_keys[should_score])
            impacts = self._impacts[postings] * (
                self._keys[postings] == pivot_keys[should_score]
            )
            scores = np.bincount(
                leading_query[should_score], impacts, len(starts)
            ).astype(np.int64)
            hits.append(
                np.column_stack([queries[starts], pivot, scores])[scores >= threshold]
            )

            # If the block bound is below the threshold, no item qualifies until a block ends or another list starts.
            limits = cursors.copy()
            limits[leading] = np.minimum(self._block_last[blocks] + 1, self._beyond)
            target = np.where(
                is_candidate, pivot + 1, np.minimum.reduceat(limits, starts)
            )
            cursors[leading] = self._items[
                np.searchsorted(
                    self._keys, self._key(terms[leading], target[leading_query])
                )
            ]
            active = has_pivot[query_idx] & (cursors < self._beyond)
            queries = queries[active]
            terms = terms[active]
            cursors = cursors[active]
        return np.concatenate(hits)
