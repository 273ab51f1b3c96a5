"""Detect benchmark contamination in training documents.

Spark builds a BM25 index of the benchmark items, using word bigrams as terms. Each document passage is run as a
query against the index, and the retrieved items are verified by word overlap. An item's threshold is a lower bound
on the best passage score of any match, so retrieval never misses a match that would pass verification. The
documents are not shuffled.
"""

import math
from collections.abc import Collection, Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from plumecast.execution import materialize, shuffle_join
from plumecast.functions.arrays import head
from plumecast.llm.batches import (
    WorkerCache,
    sizes_to_offsets,
    byte_sizes,
    concat_bytes,
    list_sizes,
    segment_ids,
    ranges,
    split_text_batches,
    split_words,
    make_text_udf,
)
from plumecast.llm.corpus import (
    DOCUMENT_KEYS,
    select_versioned_texts,
    exclude_documents,
)
from plumecast.llm.overlap import LEAK_KINDS, LeakSettings, verify_match
from plumecast.llm.wand import BlockMaxIndex

# Impact scores are normalized by their item's threshold, so a single threshold applies to all items.
_THRESHOLD = 2**30
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "longest_run": pa.int64(),
        "kind": pa.string(),
    }
)


def _normalized_words(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into lowercase alphanumeric words."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    translation_table = bytes(
        code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
    )
    offsets = pa.py_buffer(sizes_to_offsets(byte_sizes(lowercased)).astype(np.int32))
    data = pa.py_buffer(concat_bytes(lowercased).tobytes().translate(translation_table))
    return split_words(
        pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, data])
    )


def index_items(
    benchmark: DataFrame, settings: LeakSettings, shard_words: int
) -> DataFrame:
    """Compute `words`, `question` (its length in words), `weights` and `shard` for each distinct non-empty item.

    `benchmark` has `item_id` and either `text`, whose first half is treated as the question, or `question` and
    `answer`. Each bigram gets a weight; a single-word item gets one weight for that word.
    The BM25 weight of a repeated term is split evenly across its positions.
    """

    def tokenize(col_name: str) -> Column:
        return coalesce(
            make_text_udf(_normalized_words, "array<string>")(col(col_name)), array()
        )

    if "text" in benchmark.columns:
        item_words = tokenize("text")
        question_length = ceil(size("words") / 2)
    else:
        item_words = concat(tokenize("question"), tokenize("answer"))
        question_length = size(tokenize("question"))
    items = materialize(
        benchmark.withColumn("words", item_words)
        .select(col("item_id").cast("long"), "words", question_length.alias("question"))
        .distinct()
        .where(size("words") > 0)
        .withColumn("item", xxhash64("item_id", "words", "question"))
        .withColumn("length", greatest(size("words") - 1, lit(1)))
    )
    num_items, total_terms = items.agg(
        count("*"), coalesce(F.sum("length"), lit(1))
    ).first()

    leading_words = head(col("words"), col("length"))
    bigrams = transform(
        leading_words, lambda word, i: concat_ws(" ", word, get("words", i + 1))
    )
    postings = (
        items.select("item", "length", posexplode(bigrams).alias("place", "term"))
        .groupBy("item", "length", "term")
        .agg(collect_list("place").alias("places"))
    )
    idf = log1p((num_items - col("count") + 0.5) / (col("count") + 0.5))
    saturation = settings.k1 * (
        1 - settings.b + settings.b * col("length") * (num_items / total_terms)
    )
    weight = idf * (settings.k1 + 1) / (size("places") + saturation)
    item_weights = (
        shuffle_join(postings, postings.groupBy("term").count(), ["term"])
        .select("item", weight.alias("weight"), "places")
        .select("item", explode("places").alias("place"), "weight")
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("place", "weight")))["weight"].alias(
                "weights"
            )
        )
    )
    # Hash bucketing fills shards to about 90% of capacity. Overflow goes to additional shards.
    num_buckets = math.ceil(total_terms / (0.9 * shard_words))
    bucket = pmod("item", lit(num_buckets))
    bucket_offset = F.sum("length").over(
        Window.partitionBy(bucket).orderBy("item")
    ) - col("length")
    shards = items.select(
        "item",
        (floor(bucket_offset / shard_words) * num_buckets + bucket).alias("shard"),
    )
    return materialize(
        shuffle_join(shuffle_join(items, item_weights, ["item"]), shards, ["item"])
    )


def min_match_score(weights: np.ndarray, settings: LeakSettings) -> float:
    """Return a lower bound on the best passage score of any text that matches the item with these `weights`.

    A match contains a minimum number of the item's bigrams, in the worst case those with the lowest weights.
    Their total weight is divided by the number of passages needed to cover the match.
    """

    def count_passages(num_words: int) -> int:
        return math.ceil((num_words + settings.stride - 2) / (2 * settings.stride))

    item_length = len(weights) + 1
    if item_length < settings.min_words or len(weights) == 1:
        return weights.sum() / count_passages(item_length)
    min_bigrams = max(
        1, math.floor(settings.min_overlap * item_length * (1 - 1 / settings.ngram))
    )
    overlap_bound = np.sort(weights)[:min_bigrams].sum() / count_passages(
        settings.window(item_length)
    )
    if item_length < settings.min_run:
        return overlap_bound
    min_run_weight = (
        sliding_window_view(weights, settings.min_run - 1).sum(axis=1).min()
    )
    return min(overlap_bound, min_run_weight / count_passages(settings.min_run))


class _ShardSearcher:
    """Search one index shard on a worker. Words are dictionary-encoded, with extra ids for unknown and absent words."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        self._settings = settings
        self._item_ids = items["item_id"].to_pylist()
        self._questions = items["question"].to_pylist()
        word_lists = items["words"].combine_chunks()
        weight_lists = items["weights"].combine_chunks()
        encoded = word_lists.flatten().dictionary_encode()
        word_counts = list_sizes(word_lists)
        term_counts = list_sizes(weight_lists)
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        weights = weight_lists.flatten().to_numpy()
        self._vocabulary = encoded.dictionary
        self._has_single_words = bool((word_counts == 1).any())
        self._unknown, self._no_word = len(self._vocabulary), len(self._vocabulary) + 1
        self._words = np.split(word_ids, word_counts.cumsum()[:-1])
        self._weights = np.split(weights, term_counts.cumsum()[:-1])

        terms = pa.array(
            self._pairs(word_ids, word_counts)[
                ranges(sizes_to_offsets(word_counts)[:-1], term_counts)
            ]
        ).dictionary_encode()
        self._terms = terms.dictionary
        keys, posting_ids = np.unique(
            segment_ids(term_counts) * len(self._terms) + terms.indices.to_numpy(),
            return_inverse=True,
        )
        item_indices, term_ids = np.divmod(keys, len(self._terms))
        thresholds = np.array(
            [min_match_score(item_weights, settings) for item_weights in self._weights]
        )
        impacts = np.minimum(
            np.bincount(posting_ids, weights) / thresholds[item_indices], 1
        )
        self._index = BlockMaxIndex(
            term_ids, item_indices, (impacts * _THRESHOLD).astype(np.int64) + 1
        )

    def _term(
        self, word_ids: np.ndarray, next_word_ids: np.ndarray | int
    ) -> np.ndarray:
        return word_ids * (self._no_word + 1) + next_word_ids

    def _pairs(self, word_ids: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Encode the bigram starting at each word of the concatenated texts. Each text's last word forms a unigram."""
        next_word_ids = np.roll(word_ids, -1)
        next_word_ids[word_counts.cumsum()[word_counts > 0] - 1] = self._no_word
        return self._term(word_ids, next_word_ids)

    def leaks(self, word_lists: pa.ListArray) -> Iterator[tuple[int, dict]]:
        """Yield the row index and evidence for each verified match between a tokenized text and an item."""
        word_counts = list_sizes(word_lists)
        word_ids = (
            pc.index_in(word_lists.flatten(), self._vocabulary)
            .fill_null(self._unknown)
            .to_numpy()
            .astype(np.int64)
        )
        offsets = sizes_to_offsets(word_counts)
        for (row, item), hits in groupby(
            sorted(self._retrieve(word_ids, word_counts)), itemgetter(0, 1)
        ):
            item_words, weights = self._words[item], self._weights[item]
            context = self._around(
                word_ids[offsets[row] : offsets[row + 1]],
                [start for *_, start in hits],
                len(item_words),
            )
            if evidence := verify_match(
                context, item_words.tolist(), self._questions[item], self._settings
            ):
                item_terms, context_terms = (
                    self._pairs(np.asarray(ids), np.array([len(ids)]))
                    for ids in (item_words, context)
                )
                score = (
                    weights[np.isin(item_terms[:-1], context_terms)].sum()
                    / weights.sum()
                    if len(item_words) > 1
                    else 1.0
                )
                yield row, {
                    "item_id": self._item_ids[item],
                    "score": score,
                } | evidence._asdict()

    def _retrieve(
        self, word_ids: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (row index, item index, start offset) for every passage that reaches an item's threshold."""
        stride = self._settings.stride
        offsets = sizes_to_offsets(word_counts)
        passage_offsets = sizes_to_offsets(-(-word_counts // stride))
        query_terms = self._pairs(word_ids, word_counts)
        if self._has_single_words:
            query_terms = np.concatenate(
                [query_terms, self._term(word_ids, self._no_word)]
            )
        term_ids = (
            pc.index_in(pa.array(query_terms), self._terms).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(term_ids >= 0) % max(len(word_ids), 1)
        rows = np.searchsorted(offsets, positions, "right") - 1
        local_passage_ids = (positions - offsets[rows]) // stride
        keys = (passage_offsets[rows] + local_passage_ids) * len(
            self._terms
        ) + term_ids[term_ids >= 0]
        keys = np.sort(
            np.concatenate([keys, keys[local_passage_ids > 0] - len(self._terms)])
        )
        query_ids, term_ids = np.divmod(
            keys[np.diff(keys, prepend=-1) > 0], len(self._terms)
        )

        passage_ids, items, _ = self._index.search(query_ids, term_ids, _THRESHOLD).T
        rows = np.searchsorted(passage_offsets, passage_ids, "right") - 1
        return zip(
            rows.tolist(),
            items.tolist(),
            ((passage_ids - passage_offsets[rows]) * stride).tolist(),
        )

    def _around(
        self, word_ids: np.ndarray, starts: list[int], item_length: int
    ) -> list[int]:
        """Return the word ids within one match window of the passages at `starts`, which must be ascending.

        Gaps are padded with the unknown word id so that no window can span omitted text.
        """
        window_size = self._settings.window(item_length)
        end = 0
        context = []
        for start in starts:
            if context and start - window_size > end:
                context += [self._unknown] * window_size
            context += word_ids[
                max(start - window_size, end) : (
                    end := start + 2 * self._settings.stride + window_size
                )
            ].tolist()
        return context


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    shard_words: int = 2**20,
    shards_per_pass: int = 4,
) -> DataFrame:
    """Return one row per verified match between a document and a benchmark item.

    Columns: `doc_id`, `version`, `item_id`, `score` (the BM25 score around the match, relative to the item's own
    score) and the `overlap.MatchEvidence` fields. Matching ignores case, punctuation and whitespace, and each item
    is verified independently. The index is broadcast in shards of up to `shard_words` words plus one item, and the
    documents are scanned once per `shards_per_pass` shards. Neither setting affects the result.

    Null and empty texts never match. Null ids are reported as null. Duplicate documents are reported separately,
    while duplicate items are reported once. Texts and items are searched in full regardless of length. Other
    columns are ignored. The result is empty if either input is empty.
    """
    spark = documents.sparkSession
    schema = from_arrow_schema(_LEAK_SCHEMA)
    index = index_items(benchmark, settings, shard_words)

    def broadcast_shard(shard: int) -> WorkerCache:
        items = index.where(col("shard") == shard).toArrow().sort_by("item")
        return WorkerCache(spark, items, lambda table: _ShardSearcher(table, settings))

    def search_shards(shards: tuple[int, ...]) -> DataFrame:
        searchers = list(map(broadcast_shard, shards))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                words = _normalized_words(batch["text"])
                leaks = (
                    leak
                    for searcher in searchers
                    for leak in searcher.get().leaks(words)
                )
                records = [
                    {name: batch[name][row].as_py() for name in DOCUMENT_KEYS} | leak
                    for row, leak in leaks
                ]
                yield pa.RecordBatch.from_pylist(records, _LEAK_SCHEMA)

        return materialize(
            select_versioned_texts(documents).mapInArrow(search_partition, schema)
        )

    shard_groups = batched(
        sorted(index.agg(collect_set("shard")).first()[0]), shards_per_pass
    )
    return reduce(
        DataFrame.union,
        map(search_shards, shard_groups),
        spark.createDataFrame(_LEAK_SCHEMA.empty_table()),
    )


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    kinds: Collection[str] = LEAK_KINDS,
) -> DataFrame:
    """Drop documents with a benchmark leak of one of the given `kinds`, preserving all columns."""
    return exclude_documents(
        documents,
        find_leaks(documents, benchmark, settings).where(col("kind").isin(list(kinds))),
    )
