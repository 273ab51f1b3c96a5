"""A word unigram model with additive smoothing, used as the baseline for other language models."""

import math
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10

from plumecast.execution import shuffle_join
from plumecast.llm.batches import split_words
from plumecast.llm.corpus import DOCUMENT_KEYS, select_texts, select_versioned_texts
from plumecast.llm.lookups import (
    Lookup,
    count_keys,
    select_frequent_keys,
    sum_lookup_values,
)


def words_of(texts: pa.Array) -> pa.ListArray:
    return split_words(pc.ascii_lower(texts))


@dataclass(frozen=True)
class UnigramModel:
    """The `count` of each word (`key`) in the training documents. Each document also contributes one end token."""

    counts: DataFrame
    documents: int
    smoothing: float = 0.1

    @classmethod
    def fit(cls, documents: DataFrame) -> "UnigramModel":
        return cls(*count_keys(select_texts(documents), words_of), documents.count())

    def score(self, documents: DataFrame, broadcast_words: int = 2**19) -> DataFrame:
        """Return `doc_id`, `version`, `n_tokens`, `n_known`, `train_tokens` and the log10 probability `score` per row.

        A token seen c times among N tokens, with vocabulary size V, has probability (c + s) / (N + s * (V + 1)).
        Tokens are the ASCII-lowercased words plus an end token; a null or empty text has only the end token.
        Duplicate rows and rows with a null id are counted and scored normally. Texts are never truncated,
        other columns are ignored, and empty input yields an empty result.
        """
        sums = sum_lookup_values(
            select_versioned_texts(documents), words=self.lookup(broadcast_words)
        )
        return sums.select(*DOCUMENT_KEYS, *self.scores(col("words")))

    def scores(self, sums: Column, name: str = "score") -> list[Column]:
        """Build the output columns of `score` from the summed `lookup` values."""
        train_tokens, smoothed_total = self._totals
        return [
            (sums["keys"] + 1).alias("n_tokens"),
            (sums["known"] + int(self.documents > 0)).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (
                sums["score"]
                + math.log10((self.documents + self.smoothing) / smoothed_total)
            ).alias(name),
        ]

    def lookup(self, broadcast_words: int = 2**19) -> Lookup:
        def score_words(word_counts: DataFrame) -> DataFrame:
            count = coalesce("count", lit(0))
            score = log10((count + self.smoothing) / self._totals[1])
            return word_counts.select(
                "key", score.alias("score"), (count > 0).cast("long").alias("known")
            )

        frequent = score_words(
            select_frequent_keys(self.counts, broadcast_words)
        ).toArrow()
        return Lookup(
            words_of,
            frequent,
            lambda keys: score_words(shuffle_join(keys, self.counts, ["key"], "left")),
        )

    @cached_property
    def _totals(self) -> tuple[int, float]:
        """The raw and smoothed training token counts."""
        word_count, vocab_size = self.counts.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        train_tokens = word_count + self.documents
        return train_tokens, train_tokens + self.smoothing * (
            vocab_size + (self.documents > 0) + 1
        )
