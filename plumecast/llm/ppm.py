"""A byte-level language model: prediction by partial matching (PPM) with escape method C and symbol exclusion.

The model is static after training, so a byte's code length depends only on its n-gram: the byte and the
`order` bytes before it, packed into an integer whose least significant byte is the one predicted.

The context trie grows with the corpus, so it stays distributed. Below its first two levels it is partitioned
into subtrees by the last two bytes of the context; tasks build these subtrees and score the n-grams in them.
A subtree that is too large for one task is split by its leaf parents (the nodes just above its leaves), which have
at most 65,536 n-grams each. Every split then gets the aggregated counts of its leaf parents' ancestors.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from plumecast.execution import shuffle_join, task_count
from plumecast.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    byte_sizes,
    concat_bytes,
    ranges,
)
from plumecast.llm.corpus import DOCUMENT_KEYS, select_texts, select_versioned_texts
from plumecast.llm.lookups import (
    KeysOf,
    Lookup,
    count_keys,
    select_frequent_keys,
    sum_lookup_values,
)

# This byte never occurs in UTF-8. It pads the context before a text and is predicted once as the end-of-text marker.
BOUNDARY = b"\xff"
_TOP_LEVELS = 2


def _extract_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    lowered = pc.ascii_lower(texts).cast(pa.binary())
    stream = concat_bytes(
        pc.binary_join_element_wise(BOUNDARY * order, lowered, BOUNDARY, b"")
    )
    sizes = byte_sizes(lowered) + 1
    windows = np.ndarray(len(stream), ">u8", np.pad(stream, (0, 8)), strides=(1,))
    is_gram_start = np.ones(len(stream), bool)
    is_gram_start[
        ranges(sizes_to_offsets(sizes + order)[1:] - order, np.full(len(sizes), order))
    ] = False
    return to_list_array(
        (windows >> np.uint64(56 - 8 * order)).view(np.int64)[is_gram_start], sizes
    )


def make_ngram_extractor(order: int) -> KeysOf:
    """Return a function that extracts the packed n-grams for a model of the given order."""
    if not 2 <= order <= 6:
        raise ValueError("order must be from 2 to 6")
    return partial(_extract_ngrams, order=order)


def _find_sorted_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in sorted `keys`, or `len(keys)` if it is missing."""
    indices = np.searchsorted(keys, queries)
    return np.where(np.append(keys, -1)[indices] == queries, indices, len(keys))


class _Level:
    """The trie nodes at one depth, each with the counts of the bytes that followed its context.

    Every count array ends in a sentinel zero, which `_find_sorted_indices` points to for a missing node or byte.
    """

    def __init__(
        self, depth: int, grams: np.ndarray, counts: np.ndarray, parent: "_Level | None"
    ):
        self.mask = 256 ** (depth + 1) - 1
        self.grams, gram_indices = np.unique(grams & self.mask, return_inverse=True)
        self.counts = np.bincount(gram_indices, counts, len(self.grams) + 1)
        self.contexts, nodes = np.unique(self.grams >> 8, return_inverse=True)
        size = len(self.contexts) + 1
        self.totals = np.bincount(nodes, self.counts[:-1], size)
        self.kinds = np.bincount(nodes, minlength=size)
        # The count excluded from the parent after an escape: the parent's counts of the bytes seen in this node.
        self.excluded = (
            np.bincount(nodes, parent.count(self.grams), size)
            if parent
            else np.zeros(size)
        )

    def count(self, grams: np.ndarray) -> np.ndarray:
        return self.counts[_find_sorted_indices(self.grams, grams & self.mask)]

    def node(self, grams: np.ndarray) -> np.ndarray:
        return _find_sorted_indices(self.contexts, (grams & self.mask) >> 8)


def _log_probabilities(grams: np.ndarray, levels: list[_Level]) -> np.ndarray:
    """Return log10 probabilities, backing off from the longest context to a uniform distribution over unseen bytes.

    A context's escape count is the number of distinct bytes left after exclusion. The bytes of a context
    include those of all longer ones, so only the most recently escaped context needs to be excluded.
    """
    log_probs = np.zeros(len(grams))
    pending = np.ones(len(grams), bool)
    excluded_total = excluded_distinct = np.zeros(len(grams))
    for level in reversed(levels):
        nodes = level.node(grams)
        counts = level.count(grams)
        total = level.totals[nodes] - excluded_total
        num_distinct = level.kinds[nodes] - excluded_distinct
        coded = pending & (num_distinct > 0)
        log_probs[coded] += np.log10(
            np.where(counts > 0, counts, num_distinct)[coded]
            / (total + num_distinct)[coded]
        )
        pending &= counts == 0
        excluded_total = level.excluded[nodes]
        excluded_distinct = level.kinds[nodes]
    log_probs[pending] -= np.log10(256 - excluded_distinct[pending])
    return log_probs


def _context(depth: int) -> Column:
    return shiftright("key", 8).bitwiseAND(256**depth - 1)


def partition_subtrees(grams: DataFrame, order: int, group_size: int) -> DataFrame:
    """Assign each (`key`, `count`) row to a `group` of about `group_size` rows that can be scored independently.

    A row contributes to the levels from `shallowest` to `deepest`. The n-grams of a split subtree contribute only from
    their leaf parents down; ancestor nodes are added as separate rows. At most 65,536 sizes are collected or broadcast.
    """
    spark = grams.sparkSession
    subtree = _context(_TOP_LEVELS).alias("subtree")
    split_depth = order - 1
    sizes = grams.groupBy(subtree).agg(F.count("*").alias("size")).toArrow()
    num_groups = lit(
        max(task_count(spark), math.ceil(sizes["size"].to_numpy().sum() / group_size))
    )
    oversized = sizes.filter(pc.field("size") > group_size)
    if not len(oversized) or split_depth <= _TOP_LEVELS:
        full_depth_range = {"shallowest": lit(_TOP_LEVELS), "deepest": lit(order)}
        return grams.withColumns(
            full_depth_range | {"group": pmod(F.hash(subtree), num_groups)}
        )

    salt = coalesce(
        pmod(xxhash64(_context(split_depth)), ceil(col("size") / group_size)), lit(0)
    )
    assigned = grams.select("*", subtree).join(
        broadcast(spark.createDataFrame(oversized)), "subtree", "left"
    )
    assigned = assigned.select(
        *grams.columns,
        when(col("size").isNull(), _TOP_LEVELS)
        .otherwise(split_depth)
        .alias("shallowest"),
        lit(order).alias("deepest"),
        pmod(F.hash("subtree") + salt, num_groups).alias("group"),
    )

    def ancestor_at(depth: int) -> Column:
        truncated_key = col("key").bitwiseAND(256 ** (depth + 1) - 1)
        return struct(
            lit(depth).alias("deepest"),
            _context(depth).alias("node"),
            truncated_key.alias("key"),
        )

    path = inline(array(*map(ancestor_at, range(_TOP_LEVELS, split_depth))))
    ancestors = assigned.filter(col("shallowest") > _TOP_LEVELS).select(
        path, "count", "group"
    )
    totals = (
        ancestors.filter(col("count") > 0)
        .groupBy("deepest", "node", "key")
        .agg(F.sum("count").alias("count"))
    )
    ancestor_counts = shuffle_join(
        ancestors.select("deepest", "node", "group").distinct(),
        totals,
        ["deepest", "node"],
    )
    return assigned.unionByName(
        ancestor_counts.drop("node").withColumn("shallowest", col("deepest"))
    )


@dataclass(frozen=True)
class PpmModel:
    """A PPM model holding the `count` of every training n-gram (`key`), which can be saved as a table and reloaded.

    Each task builds the trie for about `group_size` n-grams at a time; this setting does not affect scores.
    """

    counts: DataFrame
    order: int
    group_size: int = 2**19

    @classmethod
    def fit(cls, documents: DataFrame, order: int = 4) -> "PpmModel":
        """Count every byte of every row's ASCII-lowercased text in contexts of up to `order` bytes."""
        return cls(
            *count_keys(select_texts(documents), make_ngram_extractor(order)), order
        )

    def score(self, documents: DataFrame, broadcast_grams: int = 2**19) -> DataFrame:
        """Return `doc_id`, `version`, the log10 probability `score` and `bits_per_byte` for every row.

        The end-of-text marker counts as a byte, and is the only byte of a null or empty text. Duplicate rows and
        rows with a null id are scored like any other. A model trained on no data gives eight bits per byte.
        Texts are never truncated, other columns are ignored, and empty input gives empty output.
        """
        sums = sum_lookup_values(
            select_versioned_texts(documents), grams=self.lookup(broadcast_grams)
        )
        return sums.select(*DOCUMENT_KEYS, *self.scores(col("grams")))

    def scores(self, sums: Column) -> list[Column]:
        """Build the `score` and `bits_per_byte` columns from the summed `lookup` values."""
        return [
            sums["score"].alias("score"),
            (-sums["score"] * math.log2(10) / sums["keys"]).alias("bits_per_byte"),
        ]

    def lookup(self, broadcast_grams: int = 2**19) -> Lookup:
        order = self.order
        # The first two levels are derived from the byte-pair counts, of which there are at most 65,536.
        pairs = (
            self.counts.groupBy(col("key").bitwiseAND(0xFFFF))
            .agg(F.sum("count"))
            .toArrow()
        )
        broadcast_pairs = self.counts.sparkSession.sparkContext.broadcast(
            (pairs[0].to_numpy(), pairs[1].to_numpy())
        )

        def score_subtrees(table: pa.Table) -> pa.Table:
            grams = table["key"].to_numpy()
            counts = table["count"].to_numpy()
            shallowest = table["shallowest"].to_numpy()
            deepest = table["deepest"].to_numpy()
            levels = []
            for depth in range(order + 1):
                in_level = (counts > 0) & (shallowest <= depth) & (depth <= deepest)
                observed = (
                    broadcast_pairs.value
                    if depth < _TOP_LEVELS
                    else (grams[in_level], counts[in_level])
                )
                levels.append(_Level(depth, *observed, levels[-1] if levels else None))
            query_grams = grams[counts == 0]
            return pa.table(
                {"key": query_grams, "score": _log_probabilities(query_grams, levels)}
            )

        def score_ngrams(grams: DataFrame) -> DataFrame:
            combined = self.counts.select("key", "count").union(
                grams.select("key", lit(0))
            )
            groups = partition_subtrees(combined, order, self.group_size).groupBy(
                "group"
            )
            return groups.applyInArrow(score_subtrees, "key long, score double")

        return Lookup(
            make_ngram_extractor(order),
            score_ngrams(select_frequent_keys(self.counts, broadcast_grams)).toArrow(),
            score_ngrams,
        )
