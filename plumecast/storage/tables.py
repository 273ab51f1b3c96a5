"""Parquet tables that are updated incrementally, one batch at a time.

Each batch is written to a new folder and then committed to a journal with the caller's `progress` metadata.
An interrupted batch is therefore applied either fully or not at all, and the metadata records which.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from plumecast.execution import materialize, task_count
from plumecast.storage.folders import Folder, Journal, new_version

_ROWS_PER_MERGE_TASK = 250_000


@dataclass(frozen=True)
class _BatchTable:
    folder: Folder
    schema: str

    @property
    def _journal(self) -> Journal:
        return Journal(self.folder / "commits")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.folder.path}/versions/{name}" for name in folders]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def progress(self) -> dict | None:
        """Return the progress metadata of the latest commit, or None if there are no commits."""
        commit = self._journal.latest()
        return commit and commit["progress"]


@dataclass(frozen=True)
class AppendTable(_BatchTable):
    """An append-only table.

    Each commit lists the folders of the last k batches, where k is the largest power of two dividing its ID.
    As in a Fenwick tree, a reader finds all n folders by reading O(log n) commits.
    """

    def _folders(self, first_id: int, last_id: int) -> list[str]:
        folders = []
        while last_id >= first_id:
            versions = self._journal.entry(last_id)["versions"]
            folders = versions + folders
            last_id = last_id - len(versions)
        return folders

    def read(self) -> DataFrame:
        return self._scan(self._folders(1, len(self._journal)))

    def add(self, df: DataFrame, progress: dict) -> None:
        latest_id = len(self._journal)
        with new_version(self.folder) as version:
            df.write.parquet(version.path, mode="append")
        previous_versions = self._folders((latest_id & latest_id + 1) + 1, latest_id)
        self._journal.append(
            {"versions": [*previous_versions, version.name], "progress": progress},
            after=latest_id,
        )


@dataclass(frozen=True)
class UpsertTable(_BatchTable):
    """A table of running aggregates with one row per key. Each batch rewrites only the affected partitions.

    `merges` maps each non-key column to the aggregate that combines its existing and incoming values.
    `partition` is a low-cardinality integer expression derived from the keys, such as a month.
    """

    keys: Sequence[str]
    merges: Mapping[str, Column]
    partition: Column

    def read(self) -> DataFrame:
        commit = self._journal.latest()
        return self._scan(list(commit["partitions"].values()) if commit else [])

    def add(self, updates: DataFrame, progress: dict) -> None:
        """Upsert `updates`, which should already be aggregated to one row per key."""
        latest_id, commit = self._journal.head()
        partitions = commit["partitions"] if commit else {}
        updates = materialize(updates)
        partition_counts = (
            updates.select(self.partition.alias("part")).groupBy("part").count()
        )
        affected_partitions = {
            f"part={part}": row_count for part, row_count in partition_counts.collect()
        }
        existing = self._scan(
            [partitions[name] for name in affected_partitions if name in partitions]
        )

        # Range partitioning splits a large partition across many tasks, while each task still writes only a few files.
        num_tasks = math.ceil(
            (sum(affected_partitions.values()) + existing.count())
            / _ROWS_PER_MERGE_TASK
        )
        unioned = updates.unionByName(existing).withColumn("part", self.partition)
        merged = (
            unioned.repartitionByRange(
                max(num_tasks, task_count(self.folder.spark)), "part", *self.keys
            )
            .groupBy("part", *self.keys)
            .agg(*(agg_expr.alias(name) for name, agg_expr in self.merges.items()))
        )
        with new_version(self.folder) as version:
            merged.write.parquet(version.path, mode="append", partitionBy="part")
        partitions |= {name: f"{version.name}/{name}" for name in affected_partitions}
        self._journal.append(
            {"partitions": partitions, "progress": progress}, after=latest_id
        )
