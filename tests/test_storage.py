import socket
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from plumecast.storage import (
    AppendTable,
    Journal,
    UpsertTable,
    output_folder,
    published,
    publishing,
    scratch_folder,
    superseded,
)


def test_rerun_replaces_published_output_only_on_success(spark, folder):
    with pytest.raises(FileNotFoundError):
        published(folder)
    for num_rows in (2, 3):
        with publishing(folder) as output:
            output.write_table("numbers", spark.range(num_rows))
    with pytest.raises(ZeroDivisionError), publishing(folder) as output:
        output.write_table("numbers", spark.range(4))
        raise ZeroDivisionError
    assert published(folder).read_table("numbers").count() == 3
    assert len((folder / "versions").names()) == 2


def test_superseded_excludes_current_and_retained_versions(folder):
    paths = []
    for _ in range(3):
        with publishing(folder) as output:
            assert [version.path for version in superseded(folder)] == paths[:-1]
            paths.append(output.path)
    assert [version.path for version in superseded(folder, keep=2)] == paths[:1]
    with pytest.raises(ValueError):
        superseded(folder, keep=0)


def test_scratch_folder_is_cleaned_up_on_exit(spark):
    with scratch_folder(spark) as scratch:
        scratch.touch("marker")
    assert scratch.names() == []


def test_append_table_read_avoids_full_journal_scan(spark, folder, monkeypatch):
    table = AppendTable(folder, "id bigint")
    for batch_id in range(12):
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), {})
    commits_read, original_entry = [], Journal.entry
    monkeypatch.setattr(
        Journal,
        "entry",
        lambda journal, number: commits_read.append(number)
        or original_entry(journal, number),
    )
    assert sorted(row.id for row in table.read().collect()) == list(
        range(12)
    ) and commits_read == [12, 8]


def test_default_output_folder_is_deterministic_per_data_dir(spark):
    first, rerun, other = (
        output_folder(spark, None, "job", data_dir).path
        for data_dir in ("/a", "/a/", "/b")
    )
    assert first == rerun != other and first.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_empty_partitioned_table_preserves_schema(spark, folder):
    empty_df = spark.createDataFrame([], "part string, value double")
    assert folder.write_table("empty", empty_df, ["part"]).dtypes == empty_df.dtypes


def test_journal_rejects_stale_writer(folder):
    journal = Journal(folder)
    journal.append({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        journal.append({"by": "second"}, after=0)
    journal.ensure_latest({"by": "first"})
    assert journal.entries() == [{"by": "first"}]


def test_journal_head_returns_latest_entry(folder):
    journal = Journal(folder)
    for commit_id in range(1, 11):
        journal.append({"number": commit_id})
        assert journal.head() == (commit_id, {"number": commit_id})


def test_upsert_rewrites_only_affected_partitions(spark, folder):
    table = UpsertTable(
        folder,
        "key int, n bigint",
        ["key"],
        {"n": F.sum("n")},
        partition=floor(col("key") / 10),
    )
    table.add(
        spark.createDataFrame([(1, 1), (2, 1), (11, 1)], table.schema), {"batch": 0}
    )
    unaffected_files = {path for path in table.read().inputFiles() if "part=1" in path}
    table.add(spark.createDataFrame([(2, 5), (3, 1)], table.schema), {"batch": 1})
    table.add(spark.createDataFrame([], table.schema), {"batch": 2})
    assert dict(table.read().collect()) == {1: 1, 2: 6, 3: 1, 11: 1}
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())
    assert table.progress() == {"batch": 2}
