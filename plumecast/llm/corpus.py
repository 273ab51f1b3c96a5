"""Corpus table schemas and helpers for joining per-document results back to their texts.

A corpus is any DataFrame with an integer `doc_id` and a string `text`. Operators read only these two
columns, so other columns cannot cause name collisions. Null text is always treated as empty.
Texts are always read in full: a task holds a few megabytes of them at a time, or a single larger text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from plumecast.execution import materialize, shuffle_join, spread
from plumecast.llm.bloom import split_by_bloom_filter

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# A document is identified by its id and text; `version` is a text hash that distinguishes texts with the same id.
DOCUMENT_KEYS = ["doc_id", "version"]
_FIELD_BYTES = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return spread(df) if name in ("documents", "pages") else df


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def version() -> Column:
    return xxhash64(text_or_empty()).alias("version")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for every row."""
    return documents.select(col("doc_id").cast("long"), text_or_empty())


def select_versioned_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `version` and `text` for every row."""
    return select_texts(documents).select("doc_id", version(), "text")


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Return the rows of `select_versioned_texts` that have a non-null id and can therefore be referenced."""
    return select_versioned_texts(documents).filter(col("doc_id").isNotNull())


def attach_text(documents: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join `text` onto `metadata`, a table of a few fixed-size columns for a subset of the documents."""
    df = select_versioned_texts(documents).select(
        "doc_id", _document_join_key(), "text"
    )
    return _join_metadata(df, metadata, "inner").select(*metadata.columns, "text")


def exclude_documents(
    documents: DataFrame, excluded: DataFrame, *, single: bool = False
) -> DataFrame:
    """Drop the documents listed in `excluded`, matching on `doc_id` (null-safe) and `version`.

    All columns are preserved. If `single` is true, also deduplicate rows with the same id and text.
    """
    df = documents.select(
        col("doc_id").cast("long"), version(), struct("*").alias("row")
    )
    df = df.select("doc_id", _document_join_key(), "row")
    return _join_metadata(
        _deduplicate_documents(df) if single else df,
        excluded.select(*DOCUMENT_KEYS),
        "left_anti",
    ).select("row.*")


def _document_join_key() -> Column:
    """Build a null-safe composite join key."""
    return struct(*DOCUMENT_KEYS).alias("document")


def _join_metadata(df: DataFrame, metadata: DataFrame, how: str) -> DataFrame:
    """Run an inner or anti join against `metadata`, shuffling as little text as possible.

    Triggers a count to estimate the size of `metadata`. If it fits the session's broadcast threshold, no text is
    shuffled. Otherwise, only rows whose ids pass a Bloom filter built from `metadata` are shuffled.
    """
    metadata = materialize(metadata)
    keyed_metadata = metadata.select("*", _document_join_key()).drop("doc_id")
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if metadata.count() * len(metadata.columns) * _FIELD_BYTES <= broadcast_threshold:
        return df.join(broadcast(keyed_metadata), "document", how)
    candidates, unmatched = split_by_bloom_filter(df, metadata, "doc_id")
    joined = shuffle_join(candidates, keyed_metadata, ["document"], how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def _deduplicate_documents(df: DataFrame) -> DataFrame:
    """Keep one row per document. Duplicate ids are found first, so only candidate rows are shuffled in full."""
    duplicate_ids = materialize(df.groupBy("doc_id").count().filter(col("count") > 1))
    if duplicate_ids.isEmpty():
        return df
    candidates, unique_rows = split_by_bloom_filter(df, duplicate_ids, "doc_id")
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(lit(0)))
    return (
        candidates.withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
        .drop("repeat")
        .unionByName(unique_rows)
    )
