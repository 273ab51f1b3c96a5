"""Group the spelling variants of words in a corpus.

Two words at edit distance 1 share the prefix before the edit and the suffix after it. Each word is therefore assigned
a few *windows* that may contain the edit, and the text outside the window is its bucket (blocking) key. Every similar
pair is matched in exactly one bucket, using a bit-sliced index. An oversized bucket's window is halved until its words
fit in a task, so nothing is capped, the vocabulary is never broadcast, and pairs are never materialized as rows.
"""

import math
import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from plumecast.execution import (
    repartition_by_input_size,
    materialize,
    shuffle_join,
    skew_join,
    task_count,
)
from plumecast.llm.bit_slices import PositionIndex
from plumecast.llm.corpus import select_texts

_LETTERS_PER_GROUP = 2**18


def word_occurrences(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `word` for every run of A-Z, a-z and U+00C0 to U+00FF, lowercasing only A-Z.

    All rows are processed, including duplicates and rows with a null id. Texts are never truncated, null and empty
    texts produce no words, and other columns are ignored.
    """
    raw_words = regexp_extract_all("text", lit(r"[A-Za-zÀ-ÿ]+"), 0)
    raw_word = col("run")
    # `translate` is slow, so use it only where `lower` could change characters outside A-Z.
    word = when(
        (lower(raw_word) == raw_word) | (octet_length(raw_word) == length(raw_word)),
        lower(raw_word),
    ).otherwise(translate(raw_word, string.ascii_uppercase, string.ascii_lowercase))
    return (
        select_texts(documents)
        .select("doc_id", explode(raw_words).alias("run"))
        .select("doc_id", word.alias("word"))
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    max_bucket_chars: int = 2**16,
) -> DataFrame:
    """Return one row per `word` that has at least `min_length` code points and occurs at least `min_count` times.

    - `n`: its frequency; `n_near`: the number of such words one insertion, deletion or substitution away
    - `form` and `form_n`: its preferred form and that form's frequency. This is the most frequent neighbor (ties
      broken by code point order) if it is at least `dominance` times as frequent as the word; otherwise null
    - `root`: the last word in the chain of preferred forms; the word itself if it has no preferred form

    Null words and other columns are ignored, word length is unbounded, and empty input produces empty output.
    `max_bucket_chars` limits the bucket size and does not affect the result.
    """
    if dominance < 2:
        raise ValueError(
            "dominance must be at least 2, or forms could lead in a circle"
        )
    word_counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialize(word_counts.filter(col("n") >= min_count))

    top_neighbor = F.min(
        when(
            col("n_near") > 0,
            struct((-col("form_n")).alias("rarity"), "form", "form_n"),
        )
    )
    preferred_form = when(
        top_neighbor["form_n"] >= dominance * F.max("n"), top_neighbor
    )
    words = materialize(
        vocabulary.unionByName(
            _find_similar_words(vocabulary, max_bucket_chars), allowMissingColumns=True
        )
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
            preferred_form.alias("best"),
        )
        .select("word", "best.form", "n", "n_near", "best.form_n")
    )
    with_roots = shuffle_join(
        words,
        _resolve_roots(words.filter("form IS NOT NULL").select("word", "form")),
        ["word"],
        "left",
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Return each `word` with its `root`. Roots propagate top-down, so a common root never becomes a hot join key.

    Frequencies grow geometrically along a chain of forms, so the number of iterations is logarithmic in corpus size.
    """
    root_edges = shuffle_join(
        edges, edges.select(col("word").alias("form")), ["form"], "left_anti"
    )
    levels = [materialize(root_edges.withColumnRenamed("form", "root"))]
    while not levels[-1].isEmpty():
        children = shuffle_join(
            edges, levels[-1].withColumnRenamed("word", "form"), ["form"]
        )
        levels.append(materialize(children.drop("form")))
    return reduce(DataFrame.unionByName, levels)


def _find_similar_words(vocabulary: DataFrame, max_bucket_chars: int) -> DataFrame:
    """Return the neighbor count and top neighbor (`form`, `form_n`) for each word and bucket with a match."""
    total_chars = vocabulary.agg(F.sum(length("word"))).first()[0] or 0
    num_groups = max(
        task_count(vocabulary.sparkSession), math.ceil(total_chars / _LETTERS_PER_GROUP)
    )
    width = col("high") - col("low")
    entries = _assign_buckets(vocabulary, max_bucket_chars).select(
        "word",
        "n",
        "bucket",
        substr("word", col("low") + 1, width + length("word") - col("shorter")).alias(
            "window"
        ),
        (col("high") > col("shorter")).alias("ends"),
        width.alias("width"),
        pmod(xxhash64("bucket"), lit(num_groups)).alias("group"),
    )
    grouped = repartition_by_input_size(entries, "group", "width").groupBy(
        "group", "width"
    )
    return grouped.applyInArrow(
        _search_bucket, "word string, n_near long, form string, form_n long"
    )


def _assign_buckets(vocabulary: DataFrame, max_bucket_chars: int) -> DataFrame:
    """Bucket each word as both the shorter and the longer word of a pair, using windows [`low`, `high`).

    `shorter` is the length of the pair's shorter word. The windows cover its characters and its end position.
    """
    lengths = explode(sequence(greatest(length("word") - 1, lit(0)), length("word")))
    pending = vocabulary.withColumn("shorter", lengths).withColumns(
        {"low": lit(0), "high": col("shorter") + 1}
    )
    assigned = []
    while True:
        entries = pending.select(
            "word", "n", "shorter", inline(_split_window())
        ).withColumn("bucket", _bucket_key())
        bucket_sizes = entries.groupBy(
            "bucket", (col("high") - col("low")).alias("width")
        ).count()
        oversized = materialize(
            bucket_sizes.filter(
                (col("count") * col("width") > max_bucket_chars) & (col("width") > 1)
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned, entries)
        flagged = materialize(
            skew_join(
                entries,
                oversized,
                ["bucket"],
                salt_by=["word"],
                how="left",
                key_counts=oversized,
            )
        )
        assigned.append(flagged.filter("count IS NULL").select(*entries.columns))
        pending = flagged.filter("count > 1")


def _split_window() -> Column:
    low, high = col("low"), col("high")
    middle = shiftright(low + high, 1)
    halves = (
        struct(start.alias("low"), stop.alias("high"))
        for start, stop in ((low, middle), (middle, high))
    )
    return F.filter(array(*halves), lambda half: half.low < half.high)


def _bucket_key() -> Column:
    affixes = left("word", col("low")), right("word", col("shorter") - col("high"))
    return concat_ws(":", "shorter", "low", "high", *affixes)


def _search_bucket(entries: pa.Table) -> pa.Table:
    """Find neighbors within each bucket. Frequent words sort first, so a bitset's lowest set bit is the top match."""
    entries = entries.sort_by(
        [("bucket", "ascending"), ("n", "descending"), ("word", "ascending")]
    )
    bucket_sizes = np.diff(
        pc.run_end_encode(entries["bucket"].combine_chunks()).run_ends.to_numpy(),
        prepend=0,
    )
    index = PositionIndex(
        entries["window"].to_pylist(),
        entries["ends"].to_numpy(),
        entries["width"][0].as_py(),
    )
    counts, top_indices = index.neighbours(bucket_sizes)
    matched = np.flatnonzero(counts)
    top_neighbors = entries.select(["word", "n"]).take(top_indices[matched])
    return pa.table(
        [entries["word"].take(matched), counts[matched], *top_neighbors.columns],
        ["word", "n_near", "form", "form_n"],
    )
