"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing (Norouzi et al., 2012).

Two fingerprints within the maximum distance are within a smaller radius in at least one segment. Each fingerprint
is indexed by its segment values and probes a small Hamming ball around each of them. Candidates are then
verified on all 64 bits, so there are no false negatives or false positives.

Probes are never materialized as rows. Two values within radius r match on at least one of r + 1 pieces, so each
segment's table is partitioned once per piece and the ball is enumerated within each task. This shuffles
`max_distance` + 1 rows per fingerprint, regardless of ball size.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from plumecast.execution import spread, task_count
from plumecast.llm.batches import ranges, slices_by_weight

_ROWS_PER_GROUP, _GROUPS_PER_TASK = 250_000, 8
_MAX_TILE_SIDE = 2**22
_PAIRS_PER_BATCH = 2**20
# A probe takes about as long as verifying this many candidates.
_PROBE_COST = 10


class ProbePlan(NamedTuple):
    """A segment, the bitmask that partitions its table (`piece`), and the XOR masks to probe it with (`flips`)."""

    segment: "Segment"
    piece: int
    flips: list[int]


class Segment(NamedTuple):
    shift: int
    width: int
    radius: int

    def ball_size(self) -> int:
        return sum(math.comb(self.width, size) for size in range(self.radius + 1))

    def routes(self) -> Iterator[ProbePlan]:
        """Yield one plan per piece, assigning each XOR mask within the radius to the first piece it doesn't change."""
        bit_combinations = (
            bits
            for size in range(self.radius + 1)
            for bits in combinations(range(self.width), size)
        )
        ball = [sum(1 << bit for bit in bits) for bits in bit_combinations]
        for low, high in pairwise(
            self.width * i // (self.radius + 1) for i in range(self.radius + 2)
        ):
            piece_mask = 2**high - 2**low
            yield ProbePlan(
                self, piece_mask, [flip for flip in ball if not flip & piece_mask]
            )
            ball = [flip for flip in ball if flip & piece_mask]


def split_bits(num_segments: int, max_distance: int) -> list[Segment]:
    """Split 64 bits into segments with sum(radius + 1) > `max_distance`, so no matching pair exceeds every radius."""
    radius, remainder = divmod(max_distance, num_segments)
    bounds = [math.ceil(64 * i / num_segments) for i in range(num_segments + 1)]
    segments = [
        Segment(bounds[i], bounds[i + 1] - bounds[i], radius - (i > remainder))
        for i in range(num_segments)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def choose_best_split(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Return the split with the lowest expected cost. Wider segments mean more probes but fewer false candidates."""

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            segment.ball_size() * (_PROBE_COST + num_fingerprints / 2**segment.width)
            for segment in segments
        )

    return min(
        (split_bits(n, max_distance) for n in range(2, max(max_distance, 2) + 1)),
        key=estimate_cost,
    )


def find_hamming_edges(
    nodes: DataFrame,
    max_distance: int,
    num_segments: int | None = None,
    tile_side: int = 256,
) -> DataFrame:
    """Return (`node`, `other`) edges that connect all fingerprints within `max_distance` bits of each other.

    `nodes` must be materialized and hold distinct `fingerprint` values, each with a `node` id. Tasks emit a
    spanning forest rather than every verified pair. Fingerprints that share a piece form a bucket. Skewed buckets
    are split into blocks using a target size of at least `tile_side`, and each pair of blocks is compared in a
    tile, which is a small fraction of a task. `num_segments` affects performance only.
    """
    if not 0 <= max_distance < 64 or not 2 <= (num_segments or 2) <= 64:
        raise ValueError("max_distance must be from 0 to 63 and segments from 2 to 64")
    num_nodes = nodes.count()
    segments = (
        split_bits(num_segments, max_distance)
        if num_segments
        else choose_best_split(num_nodes, max_distance)
    )
    plans = [plan for segment in segments for plan in segment.routes()]
    bucket_keys = [
        shiftrightunsigned("fingerprint", plan.segment.shift).bitwiseAND(plan.piece)
        for plan in plans
    ]
    indexed = spread(nodes).select(
        "node", "fingerprint", posexplode(array(bucket_keys)).alias("route", "piece")
    )

    num_rows = num_nodes * len(plans)
    num_tasks = max(
        task_count(nodes.sparkSession),
        math.ceil(num_rows / _ROWS_PER_GROUP / _GROUPS_PER_TASK),
    )
    num_groups = num_tasks * _GROUPS_PER_TASK
    avg_bucket_size = num_nodes >> min(plan.piece.bit_count() for plan in plans)
    block_size = min(
        max(tile_side, num_rows // (4 * num_groups), 2 * avg_bucket_size),
        _MAX_TILE_SIDE,
    )
    # Small enough to broadcast: fewer than four buckets per group can exceed the block size.
    skewed = (
        indexed.groupBy("route", "piece")
        .agg(ceil(count("*") / block_size).alias("parts"))
        .filter("parts > 1")
    )

    def find_group_edges(group: pa.Table) -> pa.Table:
        return _spanning_edges(group, plans, max_distance)

    return (
        indexed.join(broadcast(skewed), ["route", "piece"], "left")
        .withColumn("tile", explode(_tiles()))
        .select(
            "node",
            "fingerprint",
            "route",
            xxhash64("route", "piece", "tile").alias("tile"),
        )
        .withColumn("group", pmod("tile", lit(num_groups)))
        .repartition(num_tasks, "group")
        .groupBy("group")
        .applyInArrow(find_group_edges, "node long, other long")
    )


def _tiles() -> Column:
    """Return the ids of the tiles that pair a fingerprint's block with every block in its bucket."""
    num_blocks = coalesce("parts", lit(1))
    block = pmod(xxhash64("fingerprint"), num_blocks)
    return transform(
        sequence(lit(0), num_blocks - 1),
        lambda i: least(block, i) * num_blocks + greatest(block, i),
    )


def _spanning_edges(
    group: pa.Table, plans: list[ProbePlan], max_distance: int
) -> pa.Table:
    fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(group["node"].to_numpy(), return_inverse=True)
    tiles = np.unique(group["tile"].to_numpy(), return_inverse=True)[1].astype(
        np.uint64
    )

    roots = np.arange(len(nodes))
    for plan_index, (segment, _, flips) in enumerate(plans):
        rows = np.flatnonzero(group["route"].to_numpy() == plan_index)
        keys = (
            tiles[rows] << segment.width
            | fingerprints[rows] >> segment.shift & 2**segment.width - 1
        )
        rows = rows[np.argsort(keys)]
        row_fingerprints = fingerprints[rows]
        row_nodes = node_indices[rows]
        for left, right in _probe(np.sort(keys), flips):
            matches = np.flatnonzero(
                np.bitwise_count(row_fingerprints[left] ^ row_fingerprints[right])
                <= max_distance
            )
            roots = _union_sets(
                roots, row_nodes[left[matches]], row_nodes[right[matches]]
            )
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "other": nodes[roots[has_parent]]})


def _probe(
    sorted_keys: np.ndarray, flips: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose keys differ by a mask in `flips`, probing only from the lower index."""
    for flip in flips:
        query_indices = np.flatnonzero(sorted_keys ^ flip >= sorted_keys)
        starts = np.maximum(
            np.searchsorted(sorted_keys, sorted_keys[query_indices] ^ flip, "left"),
            query_indices + 1,
        )
        match_counts = (
            np.searchsorted(sorted_keys, sorted_keys[query_indices] ^ flip, "right")
            - starts
        )
        for batch in slices_by_weight(match_counts, _PAIRS_PER_BATCH):
            yield query_indices[batch].repeat(match_counts[batch]), ranges(
                starts[batch], match_counts[batch]
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. On input and output, `roots` maps each element to its set's smallest member."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
