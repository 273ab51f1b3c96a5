"""Exact deduplication using only DataFrame functions.

Documents are grouped by a 128-bit content hash, and each group's canonical document is chosen from lengths and ids
alone. Only documents that share a hash are re-read and compared byte for byte with the canonical one, using a salted
join to handle skew from frequent texts. Mismatches are regrouped, so a hash collision never drops a document.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from plumecast.execution import materialize, shuffle_join, skew_join
from plumecast.llm.corpus import (
    DOCUMENT_KEYS,
    attach_text,
    select_texts_with_id,
    exclude_documents,
)

_WHITE_SPACE = " \t\n\v\f\r"


def remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), _WHITE_SPACE, text)


def find_exact_duplicates(documents: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns `doc_id`, `version`, `keep_id`, `group_size`, `kept` and `text_sha256` per document. Each group keeps
    the document with the most code points, breaking ties by smallest id. Null, empty and blank texts form one
    group. Rows with the same id and text count as one document, and rows with a null id are omitted.
    `hash_bytes` does not affect the result; a shorter hash only causes more text comparisons.

    Texts are compared in full regardless of length. Other columns are ignored, and empty input gives empty output.
    """
    digest = unhex(sha2(_normalized_content(), 256)).alias("sha256")
    digests = (
        select_texts_with_id(documents)
        .select(*DOCUMENT_KEYS, length("text").alias("length"), digest)
        .distinct()
    )
    hashed = materialize(digests).withColumn("hash", substring("sha256", 1, hash_bytes))
    sort_key = struct((-col("length")).alias("shortness"), *DOCUMENT_KEYS)
    is_canonical = coalesce(sort_key == col("best"), lit(True)).alias("kept")
    while True:
        groups = hashed.groupBy("hash").agg(
            count("*").alias("count"), F.min(sort_key).alias("best")
        )
        shared_hashes = materialize(groups.filter(col("count") > 1))
        grouped = materialize(
            skew_join(
                hashed,
                shared_hashes,
                ["hash"],
                salt_by=DOCUMENT_KEYS,
                how="left",
                key_counts=shared_hashes,
            )
        )
        candidates = grouped.filter(col("count") > 1).select(
            *DOCUMENT_KEYS, "hash", is_canonical
        )
        collisions = materialize(
            _find_hash_collisions(documents, candidates, shared_hashes)
        )
        if collisions.isEmpty():
            break
        extended_hash = when(col("differs"), concat("hash", "sha256")).otherwise(
            col("hash")
        )
        hashed = (
            shuffle_join(grouped, collisions, DOCUMENT_KEYS, "left")
            .withColumn("hash", extended_hash)
            .select(*hashed.columns)
        )

    return grouped.select(
        *DOCUMENT_KEYS,
        coalesce("best.doc_id", "doc_id").alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        is_canonical,
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def _normalized_content() -> Column:
    return remove_whitespace(col("text")).cast("binary").alias("content")


def _find_hash_collisions(
    documents: DataFrame, candidates: DataFrame, hash_counts: DataFrame
) -> DataFrame:
    """Return the candidates whose content differs from that of the canonical (`kept`) document for their `hash`."""
    with_content = materialize(
        attach_text(documents, candidates).select(
            *candidates.columns, _normalized_content()
        )
    )
    canonical = (
        with_content.filter("kept")
        .groupBy("hash")
        .agg(first("content").alias("best_content"))
    )
    non_canonical = with_content.filter(~col("kept")).withColumn(
        "row", monotonically_increasing_id()
    )
    joined = skew_join(
        non_canonical, canonical, ["hash"], salt_by=["row"], key_counts=hash_counts
    )
    is_collision = (col("content") != col("best_content")).alias("differs")
    return joined.select(*DOCUMENT_KEYS, is_collision).filter("differs").distinct()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, preserving all columns. Rows with a null id are deduplicated by exact text."""
    return exclude_documents(
        documents, find_exact_duplicates(documents).filter(~col("kept")), single=True
    )
