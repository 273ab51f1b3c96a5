import datetime
from collections import Counter

import pandas as pd
import pytest

from plumecast.plans import ingestion, sql
from plumecast.settings import SourceSettings
from plumecast.sinks.daily_means import bootstrap_daily_means, merge_uploads
from plumecast.sources.readings import read_observations, read_source
from plumecast.sources.tables import read_table
from plumecast.storage import Journal, published
from tests.comparing import assert_same_rows, run_sql


def test_ingestion_quarantines_malformed_lines_and_is_idempotent(
    spark, odd_dir, folder
):
    for _ in range(2):
        ingestion.ingest_csv_uploads(spark, odd_dir, folder.path)
    valid_rows = {
        row[:2]: row[2:] for row in published(folder).read_table("readings").collect()
    }
    assert published(folder).read_table("readings").count() == len(valid_rows) == 7
    assert valid_rows[0, 2] == (
        "a",
        datetime.datetime(2019, 6, 1, 1),
        0.04,
        12.0,
        12.0,
        0.5,
    )
    assert valid_rows[0, 5][2:] == (None,) * 4
    assert valid_rows[2, 2] == (
        ' a "b", c',
        datetime.datetime(2019, 6, 3),
        None,
        7.0,
        None,
        None,
    )
    reason_counts = Counter(
        row.reason for row in published(folder).read_table("quarantine").collect()
    )
    assert reason_counts == {
        "bad_date": 2,
        "field_count": 4,
        "no_station": 3,
        "open_quote": 1,
    }


def test_merge_handles_interrupted_commit_and_overlapping_batches(
    spark, odd_dir, folder, monkeypatch
):
    monkeypatch.setattr("plumecast.sinks.daily_means._MAX_LEDGERS", 2)
    uploads_df = read_table(spark, odd_dir, "csv_uploads")
    bootstrap_daily_means(read_observations(spark, odd_dir), folder)
    merge_uploads(uploads_df.where("upload_id = 1"), folder)

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Journal, "append", raise_interrupt)
        merge_uploads(uploads_df, folder)

    expected = run_sql(sql.load_query("merge_uploads_into_daily_means"), odd_dir)
    for num_batches in (2, 1):
        merged_df = ingestion.merge_uploads_into_daily_means(
            spark, odd_dir, folder.path, num_batches
        )
        assert_same_rows(merged_df.toArrow(), expected)


def test_read_source_normalizes_custom_columns_from_csv_and_parquet(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "Extra,Date,Site,PM2.5\nx,13/01/2017 5:00,7, 57\nx,14/1/2017,7,NA\nx,,7,1\n"
    )
    timestamps = pd.to_datetime(["2017-01-13 05:00", "2017-01-14 00:00", None]).as_unit(
        "us"
    )
    pd.DataFrame(
        {"Date": timestamps, "Site": 7, "PM2.5": [57, float("inf"), 1]}
    ).to_parquet(tmp_path / "raw.parquet")
    expected = [
        ("7", datetime.datetime(2017, 1, 13, 5), 57.0),
        ("7", datetime.datetime(2017, 1, 14), None),
    ]
    for file_format in ("csv", "parquet"):
        source = SourceSettings(
            str(tmp_path / f"raw.{file_format}"), file_format, "Date", "Site"
        )
        observations_df, column_map = read_source(spark, source, {"fine dust": "PM2.5"})
        assert (
            sorted(
                observations_df.select(
                    "station", "ts", column_map["fine dust"]
                ).collect()
            )
            == expected
        )
        with pytest.raises(ValueError, match="no column CO"):
            read_source(spark, source, {"CO": "CO"})
