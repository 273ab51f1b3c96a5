"""Jobs that run each operator on the tables in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, octet_length, size, when

from plumecast.llm import archives
from plumecast.llm.corpus import read_table, select_texts, text_or_empty
from plumecast.llm.decontamination import find_leaks
from plumecast.llm.exact_dedup import find_exact_duplicates
from plumecast.llm.filter_audit import audit_filters, heuristic_filters
from plumecast.llm.lookups import count_keys, sum_lookup_values
from plumecast.llm.packing import pack_documents
from plumecast.llm.ppm import PpmModel, make_ngram_extractor
from plumecast.llm.pseudonyms import pseudonymize
from plumecast.llm.quality import QualityClassifier
from plumecast.llm.simhash import find_near_duplicates
from plumecast.llm.spelling import group_variants, word_occurrences
from plumecast.llm.token_counts import with_token_counts
from plumecast.llm.token_store import read_tokens, write_tokens
from plumecast.llm.tokenizing import tokenizer_file
from plumecast.llm.unigram import UnigramModel, words_of
from plumecast.llm.vector_search import quantize, top_k
from plumecast.storage import output_folder, scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
STORE_END_ID, PACKING_END_ID = 2, 1
SEQUENCE_TOKENS, CONTEXT_TOKENS = 2048, 4096
CONTEXT_BYTES = 4
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
# Anyone can reverse pseudonyms generated with this secret. Pass your own for real data.
EXAMPLE_SECRET = "example"


def _fold_index(num_folds: int) -> Column:
    """Assign each document to a fold from 0 to `num_folds` - 1 by hashing its id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def _with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", crc32("ids"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled good, excluding the 25% held out to evaluate the classifier."""
    return (
        read_table(spark, data_dir, "labels")
        .filter((col("quality") == 1) & (_fold_index(4) != 2))
        .select("doc_id")
    )


def piece_report(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the `pack_documents` output with a checksum in place of the token ids, plus any `extra_columns`."""
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return _with_checksum(pieces).select(*columns, *extra_columns)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and report each record."""
    output = output_folder(spark, output_dir, "archive_pages", data_dir)
    with scratch_folder(spark) as scratch:
        deduplicated = archives.deduplicate(
            archives.write_pages(read_table(spark, data_dir, "pages"), scratch), output
        )
    return archives.resolve_revisits(archives.read_headers(deduplicated)).select(
        "page_id",
        "original.payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as range-coded token ids, then read them back and report their locations and checksums."""
    output = output_folder(spark, output_dir, "store_token_ids", data_dir)
    documents = read_table(spark, data_dir, "documents")
    write_tokens(
        documents, output, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), STORE_END_ID
    )
    return _with_checksum(read_tokens(output)).drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "version"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained only on positive and unlabelled examples."""
    classifier = QualityClassifier.learn(
        read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir)
    )
    scored = classifier.scores().select(
        "doc_id", _fold_index(4).eqNullSafe(2).alias("held_out"), "score"
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every benchmark item found in a document, with the match evidence."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(documents, benchmark).drop("version")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and report the position of each piece."""
    documents = read_table(spark, data_dir, "documents")
    return piece_report(
        pack_documents(
            documents,
            tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
            PACKING_END_ID,
            SEQUENCE_TOKENS,
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level PPM model and a word unigram baseline, both trained on a 90% split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _fold_index(10).eqNullSafe(0)
    training = documents.filter(~held_out)
    word_counts, ngram_counts = count_keys(
        select_texts(training), words_of, make_ngram_extractor(CONTEXT_BYTES)
    )
    baseline = UnigramModel(word_counts, training.count())
    ppm = PpmModel(ngram_counts, CONTEXT_BYTES)
    return sum_lookup_values(
        select_texts(documents), words=baseline.lookup(), grams=ppm.lookup()
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        *baseline.scores(col("words"), "base_score"),
        *ppm.scores(col("grams"))
    )


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, secret: str = EXAMPLE_SECRET
) -> DataFrame:
    """Replace the PII in each document with pseudonyms and count the replacements."""
    documents = pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), secret
    )
    return documents.select(
        "doc_id", "text", size("replaced").cast("long").alias("n_replaced"), "replaced"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the context window."""
    counted = with_token_counts(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(PIECE_MODEL, tokenizer_dir),
    )
    return counted.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` embeddings by inner product for each embedding whose id is a multiple of `query_every`."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed by each of five filters, per source and filter ordering."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(
        documents, labels, heuristic_filters(text_or_empty()), "E", col("source")
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling at edit distance 1, if one exists."""
    return group_variants(word_occurrences(read_table(spark, data_dir, "documents")))


JOBS = (
    archive_pages,
    store_token_ids,
    exact_duplicates,
    quality_scores,
    benchmark_leaks,
    packed_pieces,
    language_model_scores,
    pseudonymized_documents,
    token_counts,
    near_duplicates,
    nearest_vectors,
    filter_interactions,
    spelling_variants,
)
