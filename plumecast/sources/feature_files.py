"""Parse the files of earlier feature runs: wide CSV sheets and JSON arrays indexed by column position."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    lit,
    min_by,
    octet_length,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unix_date,
    when,
)

from plumecast.execution import repartition_by_input_size, evaluate_once, shuffle_join
from plumecast.functions.arrays import let, tail
from plumecast.functions.documents import parse_json_object_lenient
from plumecast.functions.numbers import finite
from plumecast.functions.text import (
    parse_decimal,
    parse_iso_date,
    split_series_name,
    strip_suffix,
)

STORED_SERIES_KEYS = ("run_id", "position")

# Maps each sheet kind to the `build_stored_series` output column that holds its cells.
SHEET_COLUMNS = {
    "target": "scaled",
    "covariate": "covariate_scaled",
    "od_label": "od_label",
    "joint_label": "joint_label",
}
COVARIATE_SUFFIX = "_dynamicFeat"

# Maps each JSON array field to its file kind and element type.
_METADATA_LIST_FIELDS = {
    "primary_cat": ("categories", "int"),
    "secondary_cat": ("categories", "int"),
    "center": ("scaler", "double"),
    "scale": ("scaler", "double"),
}


def _header_names() -> Column:
    return tail(split(substring_index("content", "\n", 1), ","), 1)


def _filter_sheets(files: DataFrame) -> DataFrame:
    return files.filter(col("kind").isin(*SHEET_COLUMNS) & col("content").isNotNull())


def _parse_headers(sheets: DataFrame) -> DataFrame:
    headers = sheets.select(
        "run_id", "kind", posexplode(_header_names()).alias("position", "name")
    )
    series_cols = split_series_name(strip_suffix(col("name"), COVARIATE_SUFFIX))
    return headers.select("run_id", "kind", "position", *series_cols)


def parse_sheet_lines(files: DataFrame) -> DataFrame:
    """Parse the first well-formed line per sheet and day into run_id, kind, `step` and `values` in column order.

    Sheets are only split into lines at first; the lines are repartitioned by day before their cells are parsed.
    """
    lines = evaluate_once(_filter_sheets(files), "width", size(_header_names())).select(
        "run_id",
        "kind",
        "width",
        posexplode(split("content", "\n")).alias("line_no", "line"),
    )
    comma_count = octet_length("line") - octet_length(replace("line", lit(",")))
    valid_lines = lines.filter(
        (col("line_no") > 0) & (col("width") > 0) & (comma_count == col("width"))
    )
    dated_lines = evaluate_once(
        valid_lines, "step", unix_date(parse_iso_date(substring_index("line", ",", 1)))
    )
    keys = ["run_id", "kind", "step"]
    by_day = repartition_by_input_size(
        dated_lines.filter("step IS NOT NULL"), *keys
    ).groupBy(*keys)
    deduplicated = by_day.agg(min_by("line", "line_no").alias("line"))
    values = transform(
        tail(split("line", ","), 1), lambda cell: let(parse_decimal(cell), finite)
    )
    return evaluate_once(deduplicated, "values", values).drop("line")


def _explode_cells(lines: DataFrame) -> DataFrame:
    exploded = lines.select(
        "run_id", "kind", "step", posexplode("values").alias("position", "value")
    )
    return exploded.select(
        "run_id", "kind", "position", struct("step", "value").alias("cell")
    )


def parse_sheet_cells(files: DataFrame) -> DataFrame:
    """Return one row per sheet, column and day: run_id, kind, position, station, target, `step` and `value`."""
    join_keys = ["run_id", "kind", "position"]
    joined = shuffle_join(
        repartition_by_input_size(_explode_cells(parse_sheet_lines(files)), *join_keys),
        _parse_headers(_filter_sheets(files)),
        join_keys,
    )
    return joined.select(*join_keys, "station", "target", "cell.*")


def aggregate_run_steps(lines: DataFrame) -> DataFrame:
    """Aggregate `parse_sheet_lines` output per run into sorted distinct `steps` and a total cell `count`."""
    return lines.groupBy("run_id").agg(
        sort_array(collect_set("step")).alias("steps"),
        F.sum(size("values")).alias("count"),
    )


def parse_series_metadata(files: DataFrame) -> DataFrame:
    """Return one row per column of each run's target sheet, with its categories, center and scale."""
    return _merge_by_position(_parse_metadata_parts(files))


def build_stored_series(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Join series metadata with the (step, value) cells from `lines`, one array column per SHEET_COLUMNS entry."""
    cell_aggs = [
        sort_array(collect_list(when(col("kind") == kind, col("cell")))).alias(name)
        for kind, name in SHEET_COLUMNS.items()
    ]
    series_cells = (
        repartition_by_input_size(_explode_cells(lines), *STORED_SERIES_KEYS)
        .groupBy(*STORED_SERIES_KEYS)
        .agg(*cell_aggs)
    )
    series = shuffle_join(
        parse_series_metadata(files), series_cells, STORED_SERIES_KEYS, "left"
    )
    return series.withColumns(
        {name: coalesce(name, array()) for name in SHEET_COLUMNS.values()}
    )


def _parse_metadata_parts(files: DataFrame) -> list[DataFrame]:
    headers = _parse_headers(files.filter("kind = 'target'")).drop("kind")
    document = parse_json_object_lenient(
        col("content"),
        ", ".join(f"{name} array<double>" for name in _METADATA_LIST_FIELDS),
    )
    kinds = {kind for kind, _ in _METADATA_LIST_FIELDS.values()}
    array_cols = {
        name: coalesce(when(col("kind") == kind, col("document")[name]), array())
        for name, (kind, _) in _METADATA_LIST_FIELDS.items()
    }
    entries = (
        evaluate_once(
            files.filter(col("kind").isin(*sorted(kinds))), "document", document
        )
        .withColumns(array_cols)
        .select(
            "run_id", posexplode(arrays_zip(*array_cols)).alias("position", "entry")
        )
    )
    numeric_cols = [
        finite(col("entry")[name]).try_cast(dtype).alias(name)
        for name, (_, dtype) in _METADATA_LIST_FIELDS.items()
    ]
    return [headers, entries.select(*STORED_SERIES_KEYS, *numeric_cols)]


def _merge_by_position(parts: list[DataFrame]) -> DataFrame:
    """Merge metadata from different files into one row per series, using a single shuffle."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
    agg_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in STORED_SERIES_KEYS
    ]
    return (
        repartition_by_input_size(unioned, *STORED_SERIES_KEYS)
        .groupBy(*STORED_SERIES_KEYS)
        .agg(*agg_exprs)
        .filter("target IS NOT NULL")
    )
