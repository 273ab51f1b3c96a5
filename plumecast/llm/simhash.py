"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from plumecast.execution import materialize, shuffle_join, skew_join
from plumecast.llm.batches import (
    sizes_to_offsets,
    byte_sizes,
    concat_bytes,
    list_sizes,
    ranges,
    segment_sums,
    split_words,
    make_text_udf,
)
from plumecast.llm.components import connected_components
from plumecast.llm.corpus import DOCUMENT_KEYS, select_texts_with_id, exclude_documents
from plumecast.llm.hamming import find_hamming_edges


def _shingle_hashes(
    texts: pa.Array, length: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 of each shingle of `length` words (or all words, if fewer) and the shingle count per text."""
    word_lists = split_words(pc.ascii_lower(texts))
    word_counts = list_sizes(word_lists)
    spaced_words = pc.binary_join_element_wise(word_lists.flatten(), "", " ")
    stream = concat_bytes(spaced_words).tobytes()
    offsets = sizes_to_offsets(byte_sizes(spaced_words))
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - length + 1, 1))
    starts = ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    spans = zip(
        offsets[starts].data,
        (
            offsets[starts + np.minimum(word_counts, length).repeat(shingle_counts)] - 1
        ).data,
    )
    return (
        np.fromiter(
            (xxh64_intdigest(stream[start:end], seed) for start, end in spans),
            "<u8",
            len(starts),
        ),
        shingle_counts,
    )


def fingerprint(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of a text's shingle hashes, including duplicates.

    Words are split on ASCII whitespace, ASCII-lowercased, and joined with a single space.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        hashes, shingle_counts = _shingle_hashes(texts, shingle_words, seed)
        octets = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
        bit_counts = np.column_stack(
            [
                segment_sums(octet >> bit & 1, shingle_counts)
                for octet in octets
                for bit in range(8)
            ]
        )
        return pa.array(
            np.packbits(
                2 * bit_counts > shingle_counts[:, None], bitorder="little"
            ).view("<i8")
        )

    return make_text_udf(compute_simhash, "long")(text)


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `version`, `fingerprint` and `component_id` for every document.

    Fingerprints within Hamming distance `max_distance` are connected, and a component is labelled with its smallest id.
    Texts without words have fingerprint 0 and are matched like any other. Rows with the same id and text are
    deduplicated; rows with a null id are omitted. Fingerprints that share their smallest id count as connected.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        select_texts_with_id(documents)
        .select(*DOCUMENT_KEYS, fingerprint_col)
        .distinct()
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("count")
        )
    )
    components = connected_components(find_hamming_edges(nodes, max_distance))
    labels = shuffle_join(nodes, components, ["node"], "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    labelled = skew_join(
        fingerprints, labels, ["fingerprint"], salt_by=DOCUMENT_KEYS, key_counts=nodes
    )
    return labelled.select(*DOCUMENT_KEYS, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the smallest-id row of each component, with all columns. Rows with a null id are deduplicated by text."""
    components = find_near_duplicates(documents, shingle_words, max_distance)
    return exclude_documents(
        documents, components.filter(col("doc_id") != col("component_id")), single=True
    )
