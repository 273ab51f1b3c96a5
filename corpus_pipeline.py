"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Its result is written to
Parquet and read back, so losing an executor only recomputes part of one stage. All stages except the last
preserve their input columns, regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from plumecast.execution import spread
from plumecast.llm import jobs
from plumecast.llm.corpus import read_table
from plumecast.llm.decontamination import drop_leaks
from plumecast.llm.exact_dedup import drop_exact_duplicates
from plumecast.llm.packing import pack_documents
from plumecast.llm.quality import drop_low_quality
from plumecast.llm.simhash import drop_near_duplicates
from plumecast.llm.tokenizing import tokenizer_file
from plumecast.session import set_default_arrow_batch_size
from plumecast.storage import output_folder, publishing


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts.

    Null text is treated as empty. If there are no trusted documents, all rows are kept.
    """
    set_default_arrow_batch_size(spark)
    return drop_low_quality(
        docs, jobs.trusted_documents(spark, sf_dir), jobs.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text differs only in whitespace.

    Keeps the longest text, breaking ties by smallest id. Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the smallest id per cluster. Texts with no words form one cluster."""
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are always kept."""
    set_default_arrow_batch_size(spark)
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk with its position and token `ids`.

    Empty text produces a single end-of-document token.
    """
    set_default_arrow_batch_size(spark)
    chunks = pack_documents(
        docs,
        tokenizer_file(jobs.WORD_TOKENIZER),
        jobs.PACKING_END_ID,
        jobs.SEQUENCE_TOKENS,
    )
    return jobs.piece_report(chunks, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, publish each stage's table, and return the final one."""
    docs = read_table(spark, sf_dir, "documents")
    with publishing(
        output_folder(spark, output_dir, "corpus_pipeline", sf_dir)
    ) as version:
        for name, stage in STAGES:
            result = version.write_table(name, stage(spark, docs, sf_dir))
            docs = spread(result, splits_per_core=0.5)
    return result
