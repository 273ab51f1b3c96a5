"""WARC archives: write pages, resolve revisit records and deduplicate payloads.

Only headers are shuffled. Payloads stay in their files until the task that rewrites a file fetches
them by offset.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from plumecast.execution import repartition_by_input_size, materialize, skew_join
from plumecast.llm import warc
from plumecast.llm.files import new_file, open_file
from plumecast.storage import Folder, published, publishing

_MANIFEST = "archives"
_ARCHIVE_SCHEMA = pa.schema(
    {"file": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_HEADER_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "uri": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
_HEADERS_PER_BATCH = 4096
_LINK_FIELDS = {
    name.lower() for name in (warc.RECORD_ID, warc.CONCURRENT_TO, warc.WARCINFO_ID)
}


def write_pages(
    pages: DataFrame, output: Folder, fetched_at: datetime | None = None
) -> DataFrame:
    """Publish one response record per (`page_id`, `url`, `html`) row and return the archive manifest.

    The payload is the full HTML in UTF-8, or empty if null. Duplicate rows and rows with a null id or URL each get
    their own record. Other columns are ignored, empty input produces no archives, and no shuffle is needed.
    """
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(rows: Iterator[dict], folder_uri: str) -> Iterator[dict]:
        if (first_row := next(rows, None)) is None:
            return
        with new_file(folder_uri, ".warc.gz") as (file_uri, stream):
            for record_number, row in enumerate(chain([first_row], rows), 1):
                record_id = warc.record_id(f"{file_uri}#{record_number}")
                stream.write(
                    warc.response(
                        record_id, row["page_id"], row["url"], date, row["html"] or b""
                    ).encode()
                )
            file_size = stream.tell()
        yield {"file": file_uri, "records": record_number, "bytes": file_size}

    return _publish(
        pages.select(col("page_id").cast("long"), "url", col("html").cast("binary")),
        write_partition,
        output,
    )


def list_published_archives(output: Folder) -> DataFrame:
    """Return the most recently published archive manifest in `output`: `file`, `records` and `bytes`."""
    return published(output).read_table(_MANIFEST)


def read_headers(archives: DataFrame) -> DataFrame:
    """Read one header row per record from the archive URIs in `file`, using one task per archive.

    For responses, `payload_digest` and `payload_bytes` are computed from the payload. Revisits have their
    declared digest and a null size. Both columns are null for other record types.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            with open_file(row["file"]) as stream:
                headers = (
                    _build_header_row(row["file"], *entry)
                    for entry in warc.read_records(stream)
                )
                for header_batch in batched(headers, _HEADERS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(header_batch), _HEADER_SCHEMA)

    files = materialize(archives.select("file").dropna().distinct())
    return files.repartitionByRange(max(files.count(), 1), "file").mapInArrow(
        read_partition, from_arrow_schema(_HEADER_SCHEMA)
    )


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Add an `original` column linking each response and revisit to the first response with the same payload digest.

    Responses are ordered by page id (nulls last), then date, then record id. `original` is null for other
    record types and for revisits whose payload is not in any archive.
    """
    headers = materialize(headers)
    candidate = struct(
        col("page_id").isNull().alias("unnamed"),
        "page_id",
        "date",
        "record_id",
        "uri",
        "payload_bytes",
    )
    payloads = materialize(
        headers.groupBy("payload_digest").agg(
            F.min(when(col("record_type") == "response", candidate)).alias("original"),
            count("*").alias("count"),
        )
    )
    return skew_join(
        headers,
        payloads.drop("count"),
        ["payload_digest"],
        salt_by=["file", "offset"],
        how="left",
        key_counts=payloads,
    )


def deduplicate(
    archives: DataFrame, output: Folder, min_payload_bytes: int = 0
) -> DataFrame:
    """Publish a copy of the archives in which each payload of at least `min_payload_bytes` is stored once.

    Duplicate responses become revisits of the original. Existing revisits are redirected to the original, or keep
    their reference if there is none. Ids, lengths and block digests are regenerated for all records.
    """

    def rewrite_partition(rows: Iterator[dict], folder_uri: str) -> Iterator[dict]:
        for source_uri, headers in groupby(rows, itemgetter("file")):
            with open_file(source_uri) as source_file, new_file(
                folder_uri, ".warc.gz"
            ) as (file_uri, stream):
                for record_number, header in enumerate(headers, 1):
                    record = warc.decode(
                        source_file.read_at(header["length"], header["offset"])
                    )
                    stream.write(
                        _reassign_record_ids(record, header, folder_uri).encode()
                    )
                file_size = stream.tell()
            yield {"file": file_uri, "records": record_number, "bytes": file_size}

    is_duplicate = (col("record_id") != col("original.record_id")) & (
        col("payload_bytes") >= min_payload_bytes
    )
    original = when(is_duplicate | (col("record_type") == "revisit"), col("original"))
    plan = resolve_revisits(read_headers(archives)).select(
        "file", "offset", "length", "payload_digest", original.alias("original")
    )
    return _publish(
        repartition_by_input_size(plan, "file").sortWithinPartitions("file", "offset"),
        rewrite_partition,
        output,
    )


def _publish(
    df: DataFrame,
    writer: Callable[[Iterator[dict], str], Iterator[dict]],
    output: Folder,
) -> DataFrame:
    with publishing(output) as version:
        folder_uri = version.uri

        def run_writer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_pylist(
                list(writer(_iter_rows(batches), folder_uri)), _ARCHIVE_SCHEMA
            )

        return version.write_table(
            _MANIFEST, df.mapInArrow(run_writer, from_arrow_schema(_ARCHIVE_SCHEMA))
        )


def _iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 64
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _build_header_row(
    file_uri: str, offset: int, length: int, record: warc.Record
) -> dict:
    page_id = record.get(warc.PAGE_ID)
    header = {
        "file": file_uri,
        "offset": offset,
        "length": length,
        "record_id": record.get(warc.RECORD_ID),
        "record_type": record.get(warc.TYPE),
        "page_id": (
            int(page_id) if page_id and page_id.removeprefix("-").isdecimal() else None
        ),
        "uri": record.get(warc.TARGET_URI),
        "date": record.get(warc.DATE),
    }
    if header["record_type"] == "response":
        payload = record.split()[1]
        return header | {
            "payload_digest": warc.digest(payload),
            "payload_bytes": len(payload),
        }
    if header["record_type"] == "revisit" and (
        declared_digest := record.get(warc.PAYLOAD_DIGEST)
    ):
        return header | {"payload_digest": declared_digest.rpartition(":")[2].upper()}
    return header


def _reassign_record_ids(
    record: warc.Record, header: dict, folder_uri: str
) -> warc.Record:
    """Reassign a record's ids and convert it to a revisit if its header has an `original`.

    New ids are derived deterministically from the old ones, so references stay valid across tasks.
    """

    def derive_id(old_id: str) -> str:
        return warc.record_id(f"{folder_uri}#{old_id}")

    fields = [
        (name, derive_id(value) if name.lower() in _LINK_FIELDS else value)
        for name, value in record.fields
    ]
    record = warc.Record(fields, record.block)
    if original := header["original"]:
        return warc.to_revisit(
            record,
            header["payload_digest"],
            derive_id(original["record_id"]),
            original["uri"],
            original["date"],
        )
    if record.get(warc.TYPE) != "revisit" and (
        referenced_id := record.get(warc.REFERS_TO)
    ):
        return record.changed({warc.REFERS_TO: derive_id(referenced_id)})
    return record
