"""Document-level features for the quality classifier: surface statistics and n-gram surprisal.

Byte trigrams, word unigrams, word bigrams and word-boundary transitions are hashed into fixed-size tables and counted
over trusted texts with Spark. Texts are split into two folds by checksum, and each text is scored against the counts
of the other fold. This prevents leakage: a trusted text scores no better than any other high-quality text.
"""

import math
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumecast.llm.batches import (
    byte_sizes,
    concat_bytes,
    list_sizes,
    segment_ids,
    ranges,
    segment_sums,
    split_text_batches,
    split_words,
    make_text_udf,
)

# Bytes are counted in these classes plus two more: other ASCII and non-ASCII.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,",
    "!?",
    ";:'\"()-",
)
_NUM_CLASSES = len(_BYTE_CLASSES) + 2
# These classify a word's first character; one extra class covers everything else.
_INITIAL_CHAR_PREDICATES = ("utf8_is_lower", "utf8_is_upper", "utf8_is_decimal")
_HASH_BITS = 18
# (contexts, outcomes) for byte trigrams, unigrams, bigrams and transitions (last byte to next word's initial class).
_NGRAM_TABLE_SHAPES = (
    (2 ** (_HASH_BITS - 8), 256),
    (1, 2**_HASH_BITS),
    (1, 2**_HASH_BITS),
    (256, len(_INITIAL_CHAR_PREDICATES) + 1),
)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SMOOTHING = 0.1
_SLAB_BYTES, _PARTS_PER_TABLE = 2**19, 16
# Surprisal deducted per text for each n-gram family. A few rare transitions, e.g. around a number or name, are noise.
_ALLOWANCES = (0, 0, 0, 20)

# The surprisal features come last in the feature vector.
NUM_SURPRISAL_FEATURES = len(_NGRAM_TABLE_SHAPES)
NUM_FEATURES = _NUM_CLASSES + 7 + NUM_SURPRISAL_FEATURES


class _TextBatch:
    """A batch of texts, split into bytes and words."""

    def __init__(self, texts: pa.Array):
        self.sizes = byte_sizes(texts)
        self.stream = concat_bytes(texts)
        self.halves = np.array(
            [
                zlib.crc32(text) % 2
                for text in np.split(self.stream, self.sizes.cumsum()[:-1])
            ]
        )
        word_lists = split_words(texts)
        encoded = word_lists.flatten().dictionary_encode()
        self.counts = list_sizes(word_lists)
        self.vocabulary = encoded.dictionary
        self.words, self.rows = encoded.indices.to_numpy().astype(
            np.int64
        ), segment_ids(self.counts)
        self.has_next = self.rows[1:] == self.rows[:-1]

    def form(self) -> list[np.ndarray]:
        """Compute each text's surface features: character class distribution, length and repetition."""
        num_texts = len(self.sizes)
        word_counts = self.counts
        words = self.words
        class_lookup = np.where(
            np.arange(256) < 128, _NUM_CLASSES - 2, _NUM_CLASSES - 1
        ).astype(np.uint8)
        for class_id, chars in enumerate(_BYTE_CLASSES):
            class_lookup[list(chars.encode())] = class_id
        bins = (np.arange(num_texts) * _NUM_CLASSES).repeat(self.sizes)
        bins += np.frombuffer(
            self.stream.tobytes().translate(class_lookup.tobytes()), np.uint8
        )
        class_ratios = np.bincount(bins, minlength=_NUM_CLASSES * num_texts).reshape(
            num_texts, -1
        ).T / np.maximum(self.sizes, 1)

        distinct_words, mode_counts = _distinct_and_mode_counts(
            self.rows, words, num_texts
        )
        bigrams = (words[:-1] * len(self.vocabulary) + words[1:])[self.has_next]
        distinct_bigrams, _ = _distinct_and_mode_counts(
            self.rows[1:][self.has_next], bigrams, num_texts
        )
        adjacent_repeats = np.bincount(
            self.rows[1:][self.has_next & (words[1:] == words[:-1])],
            minlength=num_texts,
        )
        denominator = np.maximum(word_counts, 1)
        return [
            *np.sqrt(class_ratios),
            np.log1p(word_counts) / 10,
            np.log1p(self.sizes / denominator) / 2,
            segment_sums((byte_sizes(self.vocabulary) <= 3)[words], word_counts)
            / denominator,
            np.log(distinct_words + 2) / np.log(word_counts + 2),
            np.sqrt(np.maximum(mode_counts - 1, 0) / denominator),
            np.sqrt(np.maximum(word_counts - 1 - distinct_bigrams, 0) / denominator),
            np.sqrt(adjacent_repeats / denominator),
        ]

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per family, each n-gram's table index (offset by its text's fold) and the n-gram count per text."""
        context = (
            self.stream[:-2].astype(np.uint32) << 5 ^ self.stream[1:-1]
        ) & _NGRAM_TABLE_SHAPES[0][0] - 1
        is_trigram_start = np.ones(len(self.stream), bool)
        is_trigram_start[
            ranges(
                self.sizes.cumsum() - np.minimum(self.sizes, 2),
                np.minimum(self.sizes, 2),
            )
        ] = False
        trigrams = (context << 8 | self.stream[2:])[is_trigram_start[:-2]], np.maximum(
            self.sizes - 2, 0
        )

        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(zlib.crc32, word_bytes), np.uint32)
        left = self.words[:-1][self.has_next]
        right = self.words[1:][self.has_next]
        unigrams = hashes[self.words] >> 32 - _HASH_BITS, self.counts
        bigrams = (hashes[left] * _GOLDEN_RATIO + hashes[right]) >> 32 - _HASH_BITS

        last_bytes = concat_bytes(self.vocabulary)[
            byte_sizes(self.vocabulary).cumsum() - 1
        ].astype(np.int64)
        initials = pc.utf8_slice_codeunits(self.vocabulary, 0, 1)
        class_masks = [
            pc.call_function(predicate, [initials]).to_numpy(zero_copy_only=False)
            for predicate in _INITIAL_CHAR_PREDICATES
        ]
        initial_classes = np.select(
            class_masks,
            range(len(_INITIAL_CHAR_PREDICATES)),
            len(_INITIAL_CHAR_PREDICATES),
        )
        transitions = (
            last_bytes[left] * (len(_INITIAL_CHAR_PREDICATES) + 1)
            + initial_classes[right]
        )
        bigram_counts = np.maximum(self.counts - 1, 0)

        for (indices, counts), shape in zip(
            [
                trigrams,
                unigrams,
                (bigrams, bigram_counts),
                (transitions, bigram_counts),
            ],
            _NGRAM_TABLE_SHAPES,
        ):
            yield indices + (self.halves * math.prod(shape)).repeat(counts), counts


def _distinct_and_mode_counts(
    row_ids: np.ndarray, values: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of distinct values and the count of its most frequent value."""
    value_bits = int(values.max(initial=0)).bit_length()
    keys, key_counts = np.unique(row_ids << value_bits | values, return_counts=True)
    mode_counts = np.zeros(num_rows, np.int64)
    np.maximum.at(mode_counts, keys >> value_bits, key_counts)
    return np.bincount(keys >> value_bits, minlength=num_rows), mode_counts


def _count_ngrams(documents: DataFrame, num_partitions: int) -> list[np.ndarray]:
    """Build a count table per n-gram family, partitioning by document id and deduplicating texts per partition."""

    def init_tables() -> list[np.ndarray]:
        return [
            np.zeros(2 * math.prod(shape), np.int64) for shape in _NGRAM_TABLE_SHAPES
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = init_tables(), set()
        for batch in split_text_batches(batches, _SLAB_BYTES):
            if texts := set(batch["text"].to_pylist()) - seen:
                seen |= texts
                for total, (indices, _) in zip(
                    totals, _TextBatch(pa.array(texts)).grams()
                ):
                    np.add.at(total, indices, 1)
        for family, total in enumerate(totals):
            for part, counts in enumerate(np.split(total, _PARTS_PER_TABLE)):
                yield pa.record_batch(
                    {"family": [family], "part": [part], "counts": [counts.tobytes()]}
                )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(counts, np.int64)
            for counts in partial_counts["counts"].to_pylist()
        )
        return partial_counts[:1].set_column(
            2, "counts", [[total.astype(np.float32).tobytes()]]
        )

    schema = "family long, part long, counts binary"
    partial_counts = (
        documents.repartitionById(num_partitions, F.hash("doc_id"))
        .select("text")
        .mapInArrow(count_partition, schema)
    )
    tables = init_tables()
    for family, part, counts in (
        partial_counts.groupBy("family", "part")
        .applyInArrow(merge_counts, schema)
        .collect()
    ):
        tables[family].reshape(_PARTS_PER_TABLE, -1)[part] = np.frombuffer(
            counts, np.float32
        )
    return tables


class TextFeatures:
    """Maps a text column to NUM_FEATURES features, using n-gram counts from a bounded sample of `trusted` documents."""

    def __init__(self, trusted: DataFrame, num_partitions: int = 8):
        tables = []
        for counts, shape in zip(
            _count_ngrams(trusted, num_partitions), _NGRAM_TABLE_SHAPES
        ):
            out_of_fold_counts = counts.reshape(2, *shape)[::-1] + _SMOOTHING
            tables.append(
                np.log(
                    out_of_fold_counts.sum(axis=2, keepdims=True) / out_of_fold_counts
                ).astype(np.float32)
            )
        self._surprises = trusted.sparkSession.sparkContext.broadcast(tables)

    def __call__(self, text: Column) -> Column:
        def extract_features(texts: pa.Array) -> pa.Array:
            batch = _TextBatch(texts)
            surprisals = [
                np.maximum(segment_sums(table.take(indices), counts) - allowance, 0)
                / (counts + 1)
                for (indices, counts), table, allowance in zip(
                    batch.grams(), self._surprises.value, _ALLOWANCES
                )
            ]
            features = np.column_stack(batch.form() + surprisals).astype(np.float32)
            return pa.FixedSizeListArray.from_arrays(
                features.ravel(), NUM_FEATURES
            ).cast(pa.list_(pa.float32()))

        return make_text_udf(extract_features, "array<float>", _SLAB_BYTES)(text)
