"""Store a corpus as range-coded token ids, sorted by document id.

A store consists of shard files and a manifest. A shard is a sequence of blocks, each of which holds whole
documents and can be validated and decoded independently. All numbers are little-endian:

    "PCT1" | body size, u32 | checksum, u32 | document count, u32
    body:  doc_id, i64 each | doc_id validity, u8 each | token count, u32 each | range-coded token ids

The checksum is the CRC-32 of the body, seeded with the document count.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumecast.execution import estimate_input_splits, materialize, task_count
from plumecast.llm import range_coder
from plumecast.llm.batches import sizes_to_offsets, split_text_batches
from plumecast.llm.corpus import select_texts
from plumecast.llm.files import new_file, open_file
from plumecast.llm.tokenizing import ids_to_binary, broadcast_encoder
from plumecast.storage import Folder, published, publishing

_MAGIC = b"PCT1"
_FRAME_HEADER = "<4sIII"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER)
_INDEX_BYTES = 8 + 1 + 4
_MANIFEST = "shards"


def write_tokens(
    documents: DataFrame,
    output: Folder,
    tokenizer_path: str,
    eos_id: int,
    block_text_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Publish each row's token ids, followed by `eos_id`, and return the shard manifest.

    A null or empty text is stored as just `eos_id`. Null document ids sort first, ties are ordered by text, and
    duplicate rows are preserved. A block holds about `block_text_bytes` of text, or a single longer document.
    Other columns are ignored, and empty input produces no shards.
    """
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    num_shards = max(task_count(spark), estimate_input_splits(documents))
    sorted_docs = (
        select_texts(documents)
        .repartitionByRange(num_shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    with publishing(output) as version:
        output_uri = version.uri

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = split_text_batches(batches, block_text_bytes)
            if (first_block := next(blocks, None)) is None:
                return
            manifest_entry = {
                "shard": TaskContext.get().partitionId(),
                "n_documents": 0,
                "n_tokens": 0,
            }
            with new_file(output_uri, ".tokens") as (file, stream):
                for block in chain([first_block], blocks):
                    token_ids, token_counts = encoder.get().encode(
                        block["text"], eos_id
                    )
                    stream.write(encode_block(block["doc_id"], token_counts, token_ids))
                    manifest_entry["n_documents"] += len(block)
                    manifest_entry["n_tokens"] += len(token_ids)
                manifest_entry |= {"bytes": stream.tell(), "file": file}
            yield pa.RecordBatch.from_pylist([manifest_entry])

        schema = "shard long, n_documents long, n_tokens long, bytes long, file string"
        return version.write_table(
            _MANIFEST, sorted_docs.mapInArrow(write_shard, schema)
        )


def read_tokens(output: Folder) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` for every stored document, using one task per shard.

    `start` is the document's token offset in the corpus; `ids` holds little-endian unsigned 32-bit integers.
    A corrupt or truncated shard raises an error.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            offset = shard["end"] - shard["n_tokens"]
            with open_file(shard["file"]) as stream:
                for doc_ids, token_counts, token_ids in read_blocks(stream):
                    doc_offsets = offset + sizes_to_offsets(token_counts)[:-1]
                    offset += len(token_ids)
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": doc_offsets,
                            "n_tokens": token_counts,
                            "ids": ids_to_binary(token_ids, token_counts),
                        }
                    )
            if offset != shard["end"]:
                raise ValueError(
                    f"{shard['file']} does not hold the ids that the manifest lists"
                )

    # The unpartitioned window is cheap because there is only one row per shard.
    end_offset = F.sum("n_tokens").over(Window.orderBy("shard"))
    shards = materialize(
        published(output)
        .read_table(_MANIFEST)
        .select("shard", "file", "n_tokens", end_offset.alias("end"))
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return shards.repartitionByRange(max(shards.count(), 1), "shard").mapInArrow(
        read_shards, schema
    )


def encode_block(
    doc_ids: pa.Array, token_counts: np.ndarray, token_ids: np.ndarray
) -> bytes:
    index = (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        token_counts.astype("<u4"),
    )
    body = b"".join(
        [*(part.tobytes() for part in index), range_coder.encode(token_ids)]
    )
    return (
        struct.pack(
            _FRAME_HEADER,
            _MAGIC,
            len(body),
            zlib.crc32(body, len(token_counts)),
            len(token_counts),
        )
        + body
    )


def read_blocks(stream: BinaryIO) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, per-document token counts and token ids of each block in a shard."""
    while header := stream.read(_FRAME_HEADER_BYTES):
        magic, body_size, checksum, num_docs = struct.unpack(
            _FRAME_HEADER, header.ljust(_FRAME_HEADER_BYTES, b"\0")
        )
        body = stream.read(body_size) if magic == _MAGIC else b""
        if not body or zlib.crc32(body, num_docs) != checksum:
            raise ValueError("a block of token ids is damaged")
        has_doc_id = np.frombuffer(body, bool, num_docs, 8 * num_docs)
        doc_ids = pa.array(
            np.frombuffer(body, "<i8", num_docs), pa.int64(), mask=~has_doc_id
        )
        token_counts = np.frombuffer(body, "<u4", num_docs, 9 * num_docs).astype(
            np.int64
        )
        yield doc_ids, token_counts, range_coder.decode(body[_INDEX_BYTES * num_docs :])
