"""Build and validate records, the forecaster's input format for a series.

A record has a `start` time, the scaled `targets`, the covariate arrays `dynamic_feat` and the categories
`cat`. A *track* is a record covering a series' full calendar, including future steps, with `first_step`
and `last_observed`. Training records, test records and forecast inputs are all prefixes of tracks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    date_add,
    exists,
    explode,
    expr,
    flatten,
    forall,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    transform,
    when,
)

from plumecast.calendars import Calendar, Folds, step_to_label
from plumecast.execution import materialize_leanly, skew_join
from plumecast.functions.arrays import densify, head, indices, is_number_array
from plumecast.functions.numbers import finite

COVARIATE_COLUMNS = ("covariate_scaled", "od_label", "joint_label")
CATEGORY_COLUMNS = ("primary_cat", "secondary_cat")
RECORD_COLUMNS = ("start", "targets", "dynamic_feat", "cat")
LINE_KEYS = ("dataset_id", "channel", "line_no")


def to_tracks(
    features: DataFrame, keys: Sequence[str], horizon: int, frequency: str = "D"
) -> DataFrame:
    """Build tracks from a series table whose `scaled` and covariate arrays end with `horizon` future steps."""
    return features.select(
        *keys,
        "first_step",
        (col("first_step") + size("scaled") - 1 - horizon).alias("last_observed"),
        step_to_label(col("first_step"), frequency)
        .cast("timestamp_ntz")
        .cast("string")
        .alias("start"),
        col("scaled").alias("targets"),
        array(*COVARIATE_COLUMNS).cast("array<array<double>>").alias("dynamic_feat"),
        array(*CATEGORY_COLUMNS).alias("cat"),
    )


def reindex_to_daily_calendar(stored_series: DataFrame) -> DataFrame:
    """Reindex stored series to every day in their target sheet's date range, filling missing days with nulls."""
    with_bounds = stored_series.filter("size(scaled) > 0").withColumns(
        {
            "first_step": expr("get(scaled, 0).step"),
            "last_step": expr("try_element_at(scaled, -1).step"),
        }
    )
    return with_bounds.withColumns(
        {
            name: densify(col(name), col("first_step"), col("last_step"))
            for name in ("scaled", *COVARIATE_COLUMNS)
        }
    )


def truncate_tracks(tracks: DataFrame, end_step: Column, ahead: int = 0) -> DataFrame:
    """Truncate tracks at `end_step` (inclusive), keeping covariates for `ahead` extra steps.

    Drops tracks that start after `end_step`. Adds the columns `end_step` and `complete`, which is true
    when no covariate or category is null.
    """
    length = col("end_step") - col("first_step") + 1
    truncated_cols = {
        "targets": head(col("targets"), length),
        "dynamic_feat": transform(
            "dynamic_feat", lambda values: head(values, length + ahead)
        ),
    }
    has_nulls = exists(flatten("dynamic_feat"), isnull) | exists("cat", isnull)
    return (
        tracks.withColumn("end_step", end_step)
        .filter(length > 0)
        .withColumns(truncated_cols)
        .withColumn("complete", ~has_nulls)
    )


def build_training_records(tracks: DataFrame, folds: Folds) -> DataFrame:
    """Build one training record per track, ending before the test folds."""
    return truncate_tracks(tracks, folds.train_end(col("last_observed")))


def build_fold_records(tracks: DataFrame, folds: Folds) -> DataFrame:
    """Build one record per `fold` for each track with a training record, expanding by one horizon per fold."""
    last_observed = col("last_observed")
    trainable_tracks = tracks.filter(
        folds.train_end(last_observed) >= col("first_step")
    )
    return truncate_tracks(
        trainable_tracks.select("*", folds.numbers()),
        folds.fold_end(last_observed, col("fold")),
    )


def covariate_lengths_match() -> Column:
    """Check that every covariate array has the same length as `targets`."""
    return forall(
        "dynamic_feat", lambda values: array_size(values).eqNullSafe(size("targets"))
    )


def explode_records(records: DataFrame) -> DataFrame:
    """Explode readable records into one row per day, with the first three covariates and two categories."""
    exploded = records.select(
        "*", posexplode(when(col("readable"), col("targets"))).alias("offset", "value")
    )
    covariates = {
        name: finite(get(get("dynamic_feat", i), "offset"))
        for i, name in enumerate(["covariate", "od_label", "joint_label"])
    }
    return exploded.select(
        *LINE_KEYS,
        date_add(col("start").cast("date"), "offset").alias("day"),
        finite(col("value")).alias("value"),
        *(column.alias(name) for name, column in covariates.items()),
        *(get("cat", i).alias(name) for i, name in enumerate(CATEGORY_COLUMNS)),
    )


def with_validation_errors(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validate parsed lines, returning their key and `keep` columns with an array of errors in `problems`.

    A line must have as many covariates and categories as the first readable training line in its dataset.
    Each line is parsed once; only the `keep` columns and a few scalars are shuffled for the comparison.
    """
    shapes = records.select(
        *LINE_KEYS,
        *keep,
        "readable",
        size("dynamic_feat").alias("covariates"),
        size("cat").alias("categories"),
        covariate_lengths_match().alias("lengths_fit"),
        forall(
            "dynamic_feat",
            lambda values: values.isNull() | is_number_array(values, size(values)),
        ).alias("all_known"),
    ).transform(materialize_leanly)
    readable_line_no = when(col("readable"), col("line_no"))
    expected_shapes = (
        shapes.filter("channel = 'train'")
        .groupBy("dataset_id")
        .agg(
            *(
                min_by(name, readable_line_no).alias(f"model_{name}")
                for name in ("covariates", "categories")
            )
        )
    )
    error_conditions = {
        "covariate_count": "covariates != model_covariates",
        "category_count": "categories != model_categories",
        "covariate_length": "NOT lengths_fit",
        "covariate_missing": "NOT all_known",
    }
    failed_checks = array_compact(
        array(
            *(
                when(expr(condition), error)
                for error, condition in error_conditions.items()
            )
        )
    )
    errors = when(col("readable"), failed_checks).otherwise(array(lit("unreadable")))
    joined = skew_join(
        shapes,
        expected_shapes,
        ["dataset_id"],
        salt_by=LINE_KEYS,
        how="left",
        count_now=True,
    )
    return joined.select(*LINE_KEYS, *keep, errors.alias("problems"))


def explode_validation_errors(validated: DataFrame) -> DataFrame:
    """Explode validation errors into one row per line and `problem`."""
    return validated.select(*LINE_KEYS, explode("problems").alias("problem"))


def build_context_windows(
    series: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    context_length: int,
    horizon: int,
) -> DataFrame:
    """Build sliding `context` and `future` windows for each series and `origin` with a non-null value.

    The context ends at the origin. `scaled` must start at the calendar's first step, and windows lie
    entirely within the calendar. Each window is sliced from its series' row, so the heavily
    overlapping data is never shuffled.
    """
    offset = explode(
        indices(lit(calendar.length - context_length - horizon + 1))
    ).alias("skipped")
    windows = series.select(*keys, "scaled", offset).filter(
        f"get(scaled, skipped + {context_length - 1}) IS NOT NULL"
    )
    return windows.selectExpr(
        *keys,
        f"skipped + {calendar.first + context_length - 1} AS origin",
        f"slice(scaled, skipped + 1, {context_length}) AS context",
        f"slice(scaled, skipped + {context_length + 1}, {horizon}) AS future",
    )
