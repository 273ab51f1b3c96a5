"""Folders of tables and small JSON documents, with atomic publishing."""

import bisect
import itertools
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumecast.session import get_shared_dir

_SCHEMA_FILE = "_schema.json"


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().toASCIIString()

    def _locate(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def holds(self, name: str) -> bool:
        fs, path = (self / name)._locate()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._locate()
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def fingerprint(self) -> list[list[int]]:
        """Return the size and modification time of each entry matching the path, which may be a glob."""
        fs, path = self._locate()
        return [
            [
                fs.getContentSummary(status.getPath()).getLength(),
                status.getModificationTime(),
            ]
            for status in fs.globStatus(path) or []
        ]

    def modified_at(self, name: str) -> float:
        fs, path = (self / name)._locate()
        return fs.getFileStatus(path).getModificationTime() / 1000

    def touch(self, name: str) -> None:
        """Create an empty marker file, or update its modification time."""
        fs, path = (self / name)._locate()
        fs.create(path, True).close()

    def read_json(self, name: str) -> Any:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Write a JSON document atomically. An existing file is never overwritten."""
        fs, path = (self / name)._locate()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new Parquet table and return a DataFrame that reads from it."""
        table = self / name
        df.write.parquet(
            table.path, partitionBy=list(partition_by) or None, compression="zstd"
        )
        # Save the schema, since an empty partitioned table has no data files to infer it from.
        table.write_json(_SCHEMA_FILE, df.schema.jsonValue())
        return self.read_table(name)

    def read_table(self, name: str) -> DataFrame:
        """Read a table written by `write_table`."""
        table = self / name
        schema = StructType.fromJson(table.read_json(_SCHEMA_FILE))
        return self.spark.read.schema(schema).parquet(table.path).select(*schema.names)


class Journal:
    """A commit log of numbered JSON entries in a folder. Appending an entry commits a change atomically."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @staticmethod
    def _name(entry_id: int) -> str:
        return f"{entry_id:010d}.json"

    def __len__(self) -> int:
        # IDs are contiguous, so exponential search finds the last without listing a long-running stream's entries.
        def is_missing(entry_id: int) -> bool:
            return not self.folder.holds(self._name(entry_id))

        upper_bound = next(
            filter(is_missing, (2**power for power in itertools.count()))
        )
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)

    def entry(self, entry_id: int) -> dict:
        return self.folder.read_json(self._name(entry_id))

    def entries(self) -> list[dict]:
        return [self.entry(entry_id) for entry_id in range(1, len(self) + 1)]

    def head(self) -> tuple[int, dict | None]:
        """Return the latest entry's ID and content, or (0, None) if the journal is empty."""
        latest_id = len(self)
        return latest_id, self.entry(latest_id) if latest_id else None

    def latest(self) -> dict | None:
        return self.head()[1]

    def append(self, entry: dict, after: int | None = None) -> None:
        """Append an entry. Raise FileExistsError if `after` is given and is no longer the latest ID."""
        latest_id = len(self) if after is None else after
        self.folder.write_json(self._name(latest_id + 1), entry)

    def ensure_latest(self, entry: dict) -> None:
        """Append an entry unless it is already the latest, so that retries are idempotent."""
        latest_id, latest_entry = self.head()
        if latest_entry != entry:
            self.append(entry, after=latest_id)


def output_folder(
    spark: SparkSession, output_dir: str | None, job: str, data_dir: str | None = None
) -> Folder:
    """Return the folder at `output_dir`, defaulting to one under the session's shared folder.

    The default is stable across runs of a job on the same `data_dir`, and unique if no `data_dir` is given.
    """
    key = (
        uuid.uuid5(uuid.NAMESPACE_URL, str(data_dir).rstrip("/"))
        if data_dir
        else uuid.uuid4()
    )
    return Folder(
        spark, output_dir or f"{get_shared_dir(spark)}/outputs/{job}-{key.hex}"
    )


@contextmanager
def new_version(output: Folder) -> Iterator[Folder]:
    """Create a uniquely named version folder in `output`, and delete it if the block raises."""
    version = output / "versions" / uuid.uuid4().hex
    fs, path = version._locate()
    fs.mkdirs(path)
    try:
        yield version
    except BaseException:
        fs.delete(path, True)
        raise


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a uniquely named temporary folder in the session's shared folder, and delete it on exit."""
    scratch = Folder(spark, f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}")
    fs, path = scratch._locate()
    fs.mkdirs(path)
    try:
        yield scratch
    finally:
        fs.delete(path, True)


@contextmanager
def publishing(output: Folder) -> Iterator[Folder]:
    """Yield a new version folder and publish it as the current version of `output` if the block succeeds.

    Readers of the previous version are unaffected, and a failed run publishes nothing.
    """
    with new_version(output) as version:
        yield version
    publish(output, version.name)


def publish(output: Folder, version: str) -> None:
    """Make a completed version the current one for readers of `output`."""
    Journal(output / "published").ensure_latest({"version": version})


def published(output: Folder) -> Folder:
    """Return the most recently published version folder in `output`."""
    entry = Journal(output / "published").latest()
    if entry is None:
        raise FileNotFoundError(f"nothing is published in {output.path}")
    return output / "versions" / entry["version"]


def superseded(output: Folder, keep: int = 1) -> list[Folder]:
    """List the published versions still present in `output`, oldest first, excluding the latest `keep`.

    `published` no longer returns them, so their owner may delete them. Versions that were never
    published, such as those of a run in progress, are not listed.
    """
    if keep < 1:
        raise ValueError("the current version must be kept")
    newest_first = dict.fromkeys(
        entry["version"] for entry in reversed(Journal(output / "published").entries())
    )
    versions = output / "versions"
    return [
        versions / name
        for name in reversed(list(newest_first)[keep:])
        if versions.holds(name)
    ]
