"""Helpers for building small input tables and reshaping results for comparison."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from plumecast.settings import SPECIES, TARGETS
from plumecast.sources.tables import table_path

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us")
_DAY = pa.date32()
_METRICS = pa.list_(pa.struct({"metric_name": _TEXT, "metric_value": _NUMBER}))

TABLE_COLUMNS = {
    "readings": {"reading_id": _ID, "date_text": _TEXT, "station": _TEXT}
    | dict.fromkeys([*TARGETS.values(), "so2", "co"], _NUMBER),
    "species_readings": {"reading_id": _ID, "date_text": _TEXT, "station": _TEXT}
    | dict.fromkeys(SPECIES, _NUMBER),
    "csv_uploads": {
        "upload_id": _ID,
        "uploaded_at": _TIME,
        "content": _TEXT,
        "file_name": _TEXT,
    },
    "feature_files": {"run_id": _ID, "kind": _TEXT, "content": _TEXT},
    "channel_lines": {
        "dataset_id": _ID,
        "channel": _TEXT,
        "line_no": _ID,
        "line": _TEXT,
    },
    "attribution_bundles": {
        "bundle_id": _ID,
        "station": _TEXT,
        "target": _TEXT,
        "first_day": _DAY,
        "body": _TEXT,
    },
    "forecast_requests": {"request_id": _ID, "station": _TEXT, "target": _TEXT}
    | {"context_start": _DAY, "forecast_day": _DAY, "confidence": pa.int32()}
    | {"num_samples": pa.int32(), "add_samples": _TEXT},
    "forecast_replies": {"reply_id": _ID, "request_id": _ID, "body": _TEXT},
    "training_jobs": {
        "job_name": _TEXT,
        "deployment_id": _ID,
        "created_at": _TIME,
        "status": _TEXT,
    }
    | {
        "output_path": _TEXT,
        "final_metrics": _METRICS,
        "tuning_job": _TEXT,
        "objective": _TEXT,
    },
    "saved_models": {"model_name": _TEXT, "deployment_id": _ID, "created_at": _TIME}
    | {"output_path": _TEXT, "model_data_url": _TEXT},
    "tensor_dumps": {
        "job_name": _TEXT,
        "tensor_name": _TEXT,
        "step": _ID,
        "elements": pa.list_(_NUMBER),
    },
}


def write_rows(path: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet. Values follow the order of TABLE_COLUMNS; omitted trailing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_COLUMNS[table_name], row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_COLUMNS[table_name])), path
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        write_rows(table_path(str(data_dir), name), name, rows)
    return str(data_dir)


def network(days: int = 260, seed: int = 0) -> pd.DataFrame:
    """Generate daily series per (station, target) with a shared weather signal, weekly seasonality and varied gaps."""
    rng = np.random.default_rng(seed)
    day_index = np.arange(days)
    weather = pd.Series(rng.normal(size=days)).ewm(alpha=0.25).mean().to_numpy() * 2.5
    columns = {}
    for station in ("a", "b_2", "late", "sparse", "tiny"):
        for target, scale in zip(TARGETS, (0.01, 0.008, 12, 7)):
            signal = (
                4
                + rng.uniform(0.5, 1) * weather
                + np.sin(2 * np.pi * day_index / 7 + rng.uniform(0, 6))
            )
            values = (scale * (signal + rng.normal(scale=0.3, size=days))).round(4)
            columns[station, target] = np.where(rng.random(days) < 0.08, np.nan, values)
    pdf = pd.DataFrame(columns, pd.date_range(end="2019-12-31", periods=days).date)
    pdf.columns.names = ["station", "target"]

    pdf.loc[(day_index > 40) & (day_index < 70), "b_2"] = np.nan
    pdf.loc[(day_index < 90) | (day_index > days - 20), "late"] = np.nan
    pdf["late", "O3"] = pdf["late", "O3"] * 0 + 0.021
    pdf.loc[rng.random(days) > 12 / days, "sparse"] = np.nan
    pdf["tiny"] = np.nan
    for count, target in enumerate(TARGETS):
        pdf.loc[pdf.index[[10, 15, 17][:count]], ("tiny", target)] = [3.0, 8.0, 7.0][
            :count
        ]
    pdf.iloc[120] = np.nan
    pdf.loc[pdf.index[[0, -1]], ("a", "NO2")] = 0.04
    return pdf


def to_readings(values: pd.DataFrame) -> list[tuple]:
    """Return one reading per station and timestamp with at least one non-null value."""
    rows = [
        (f"{pd.Timestamp(timestamp):%d/%m/%Y %H:%M}", station, *measurements)
        for station in values.columns.unique(0)
        for timestamp, *measurements in values[station][list(TARGETS)]
        .dropna(how="all")
        .itertuples()
    ]
    return [(reading_id, *row) for reading_id, row in enumerate(rows)]


def wide(
    result: DataFrame | pd.DataFrame, column: str, index: str = "day"
) -> pd.DataFrame:
    """Pivot one result column to the wide format returned by `network`."""
    pdf = result.toPandas() if isinstance(result, DataFrame) else result
    return (
        pdf.pivot(index=index, columns=["station", "target"], values=column)
        .sort_index(axis=1)
        .astype(float)
    )


def fill_linear(values: pd.DataFrame) -> pd.DataFrame:
    """Fill interior gaps by linear interpolation."""
    return values.interpolate(limit_area="inside")


def robust_scale(values: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
    iqr = values.quantile(0.75) - values.quantile(0.25)
    return values.median(), iqr.mask(iqr < 1e-9, 1)
