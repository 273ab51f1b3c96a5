"""Test job output files by reading them back without Spark."""

import csv
import json
from pathlib import Path

import pytest

from plumecast.plans import grids, stored_runs
from plumecast.settings import TARGETS
from plumecast.storage import published
from tests.odd_rows import SPECIAL_CHARS_STATION


def read_json_lines(folder):
    return [
        json.loads(line)
        for path in Path(folder.path).glob("part-*")
        for line in path.read_text().splitlines()
    ]


def to_request_instance(row):
    target = ["NaN" if value is None else value for value in row.targets]
    return {
        "start": row.start,
        "target": target,
        "dynamic_feat": row.dynamic_feat,
        "cat": row.cat,
    }


def to_sorted_json(documents):
    return sorted(json.dumps(document, sort_keys=True) for document in documents)


@pytest.mark.parametrize(
    "job", [stored_runs.training_records, stored_runs.rolling_test_records]
)
def test_writes_complete_records_with_short_and_long_keys(
    spark, sample_dir, folder, job
):
    rows = job(spark, sample_dir, folder.path).collect()
    output = published(folder)
    expected = [to_request_instance(row) for row in rows if row.complete]
    assert any("NaN" in record["target"] for record in expected)
    assert to_sorted_json(read_json_lines(output / "short_keys")) == to_sorted_json(
        expected
    )
    long_keys = ["start", "target", "feat_dynamic_real", "feat_static_cat"]
    assert to_sorted_json(read_json_lines(output / "long_keys")) == to_sorted_json(
        dict(zip(long_keys, r.values())) for r in expected
    )
    assert output.read_table("incomplete").count() == len(rows) - len(expected) > 0


def test_writes_one_request_per_complete_payload(spark, sample_dir, folder):
    rows = stored_runs.forecast_request_payloads(
        spark, sample_dir, folder.path
    ).collect()
    configuration = {
        "num_samples": 100,
        "output_types": ["quantiles", "samples"],
        "quantiles": ["0.1", "0.5", "0.9"],
    }
    expected = [
        {"instances": [to_request_instance(row)], "configuration": configuration}
        for row in rows
        if row.complete
    ]
    assert expected and to_sorted_json(
        read_json_lines(published(folder) / "requests")
    ) == to_sorted_json(expected)


def test_exports_wide_sheets_as_csv_with_one_row_per_day(spark, odd_dir, folder):
    grids.export_wide_sheets(spark, odd_dir, folder.path)
    paths = Path(published(folder).path).glob("sheets/*/part-*")
    sheets = [
        list(csv.reader(path.read_text(encoding="utf-8").splitlines(keepends=True)))
        for path in paths
    ]
    assert len(sheets) == 9
    (sheet,) = [
        rows
        for rows in sheets
        if rows[0][1:] == [f"{target}_{SPECIAL_CHARS_STATION}" for target in TARGETS]
    ]
    days = [row[0] for row in sheet[1:]]
    assert days == sorted(days) and sheet[1] == ["2019-03-31", "", "", "", ""]
    assert list(map(float, sheet[1 + days.index("2019-06-30")][1:])) == [
        1e-7,
        0.1,
        0.2,
        123456789.125,
    ]
