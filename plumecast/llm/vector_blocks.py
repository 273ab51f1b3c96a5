"""One shard of a vector index, searched a block at a time with block-max pruning (Mallia et al., 2024).

Each component maps to two terms, one per sign. A block stores the maximum of every term, so their query-weighted sum
is an upper bound on the query's scores in that block. All values are integers, so bounds and scores are exact.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

_SCORES_PER_BATCH = 2**22


class Hits(NamedTuple):
    """Parallel arrays of query indices, vector ids and scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class Bar(NamedTuple):
    """Per-query pruning threshold: the score and id of the worst hit that can still be in the top k."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def lowest(cls, num_queries: int) -> "Bar":
        return cls(
            np.full(num_queries, np.iinfo(np.int64).min),
            np.full(num_queries, np.iinfo(np.int64).max),
        )

    def is_met(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        min_scores = self.scores[query_idx].astype(scores.dtype)
        return (scores > min_scores) | (
            (scores == min_scores) & (ids <= self.ids[query_idx])
        )


class SearchResult(NamedTuple):
    hits: Hits
    bar: Bar
    blocks_scored: int


class Shard(NamedTuple):
    """Vector blocks sorted by minimum id, with their `ids`, `used` slot mask, `forward` index and term `maxima`."""

    ids: np.ndarray
    used: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> "Shard":
        """Reorder the vectors so that similar ones are adjacent, then split them into blocks."""
        slots = np.arange(-(-len(ids) // block_size) * block_size).reshape(
            -1, block_size
        )
        members = _bisection_order(vectors, block_size)[np.minimum(slots, len(ids) - 1)]
        by_id = np.argsort(ids[members].min(axis=1), kind="stable")
        min_dtype = np.min_scalar_type(
            min(int(vectors.min()) - 1, -int(vectors.max()) - 1)
        )
        forward = vectors.astype(min_dtype)[members[by_id]].mT
        maxima = np.hstack([forward.max(axis=2), -forward.min(axis=2)])
        return cls(
            ids[members[by_id]],
            slots[by_id] < len(ids),
            np.ascontiguousarray(forward),
            maxima,
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, threshold: Bar
    ) -> SearchResult:
        """Return each query's top `k` hits that meet its threshold, excluding its own id, and the updated threshold.

        A query visits blocks by descending upper bound and stops at the first that cannot meet its threshold. All
        queries advance together in growing batches of blocks, so one matrix product scores a block for many queries.
        """
        dim, block_size = self.forward.shape[1:]
        queries = np.pad(queries, ((0, 0), (0, max(dim - queries.shape[1], 0))))[
            :, :dim
        ]
        dtype = _exact_sum_dtype(
            np.abs(queries.astype(float)).sum(axis=1).max() * float(self.maxima.max())
        )
        queries = queries.astype(dtype)
        forward = self.forward.astype(dtype)
        bounds = (
            np.maximum(np.hstack([queries, -queries]), 0) @ self.maxima.astype(dtype).T
        )
        order = np.argsort(-bounds, axis=1, kind="stable")
        min_ids = self.ids.min(axis=1)

        best, threshold = Hits(*np.zeros((3, 0), np.int64)), Bar(
            threshold.scores.copy(), threshold.ids.copy()
        )
        active = np.arange(len(queries))
        start = 0
        blocks_scored = 0
        while len(active) and start < len(self.ids):
            stop = start + min(
                3 * start + 1, max(1, _SCORES_PER_BATCH // (len(active) * block_size))
            )
            blocks = order[active, start:stop]
            is_candidate = threshold.is_met(
                active[:, None], bounds[active[:, None], blocks], min_ids[blocks]
            )
            hits = self._score(
                queries,
                forward,
                active[np.nonzero(is_candidate)[0]],
                blocks[is_candidate],
                threshold,
            )
            not_self = hits.ids != query_ids[hits.queries]
            best = _keep_top_k(
                Hits(
                    *(
                        np.concatenate([old, new[not_self]])
                        for old, new in zip(best, hits)
                    )
                ),
                k,
                threshold,
            )
            active = active[is_candidate[:, -1]]
            start = stop
            blocks_scored = blocks_scored + int(is_candidate.sum())
        return SearchResult(best, threshold, blocks_scored)

    def _score(
        self,
        queries: np.ndarray,
        forward: np.ndarray,
        query_idx: np.ndarray,
        blocks: np.ndarray,
        threshold: Bar,
    ) -> Hits:
        """Score the (query, block) pairs in `query_idx` and `blocks` and return the hits that meet the threshold."""
        by_block = np.argsort(blocks)
        query_idx = query_idx[by_block]
        blocks = blocks[by_block]
        scores = np.empty((len(blocks), forward.shape[2]), forward.dtype)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(blocks, prepend=-1)).tolist(), len(blocks)]
        ):
            np.dot(
                queries[query_idx[start:stop]],
                forward[blocks[start]],
                out=scores[start:stop],
            )
        pairs, slots = np.nonzero(
            scores >= threshold.scores[query_idx, None].astype(scores.dtype)
        )
        query_idx = query_idx[pairs]
        ids = self.ids[blocks[pairs], slots]
        scores = scores[pairs, slots]
        is_hit = self.used[blocks[pairs], slots] & threshold.is_met(
            query_idx, scores, ids
        )
        return Hits(query_idx[is_hit], ids[is_hit], scores[is_hit].astype(np.int64))


def _exact_sum_dtype(max_sum: float) -> type:
    """Return the fastest dtype that sums integers up to `max_sum` without rounding."""
    return np.float32 if max_sum < 2**24 else np.float64 if max_sum < 2**52 else object


def _keep_top_k(hits: Hits, k: int, threshold: Bar) -> Hits:
    """Return the top `k` hits per query, updating `threshold` in place to the k-th hit where there is one."""
    order = np.lexsort((hits.ids, -hits.scores, hits.queries))
    ranks = np.arange(len(order)) - np.searchsorted(
        hits.queries[order], hits.queries[order]
    )
    kth = order[ranks == k - 1]
    threshold.scores[hits.queries[kth]], threshold.ids[hits.queries[kth]] = (
        hits.scores[kth],
        hits.ids[kth],
    )
    return Hits(*(column[order[ranks < k]] for column in hits))


def _bisection_order(vectors: np.ndarray, block_size: int) -> np.ndarray:
    """Order the vectors by recursive bisection on the highest-variance component, which keeps block maxima low."""
    order = np.arange(len(vectors))
    float_vectors = vectors.astype(np.float32)
    for level in range(((len(vectors) - 1) // block_size).bit_length(), 0, -1):
        for start in range(0, len(order), block_size << level):
            members = order[start : start + (block_size << level)]
            values = float_vectors[members]
            members[:] = members[
                np.argsort(values[:, values.var(axis=0).argmax()], kind="stable")
            ]
    return order
