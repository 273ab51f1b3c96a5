"""Views over stored explanation bundles, used for importance, dependence and decision plots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumecast.calendars import date_to_step, step_label_column
from plumecast.execution import materialize
from plumecast.operators import explanations
from plumecast.sinks.by_series import write_by_series
from plumecast.sources.bundles import parse_bundles, sound_bundles
from plumecast.sources.tables import read_table
from plumecast.storage import output_folder, publishing

_BUNDLE_KEYS = ("bundle_id",)
_BUNDLE_SERIES_KEYS = ("bundle_id", "station", "target")


def _load_valid_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sound_bundles(
        parse_bundles(read_table(spark, data_dir, "attribution_bundles"))
    )


def _with_date_labels(df: DataFrame) -> DataFrame:
    return df.select(
        *(step_label_column() if name == "step" else name for name in df.columns)
    )


def load_attribution_bundles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load explanation bundles as a long-format table of attributions by day and feature.

    Publishes valid bundles to `explanations` and invalid ones, with their rejection reason, to `quarantine`.
    Use `sinks.by_series.read_series` to read the published explanations for a single series.
    """
    parsed_df = materialize(
        parse_bundles(read_table(spark, data_dir, "attribution_bundles"))
    )
    with publishing(output_folder(spark, output_dir, "bundles", data_dir)) as output:
        output.write_table(
            "quarantine",
            parsed_df.filter("reason IS NOT NULL").select(
                *_BUNDLE_SERIES_KEYS, "reason"
            ),
        )
        stored_df = write_by_series(
            sound_bundles(parsed_df), output, "explanations", row_id="bundle_id"
        )
    flagged_df = stored_df.withColumn(
        "has_interactions", col("interactions").isNotNull()
    )
    return explanations.attribution_rows(
        flagged_df, [*_BUNDLE_SERIES_KEYS, "has_interactions"]
    ).select(
        *_BUNDLE_SERIES_KEYS,
        step_label_column(),
        "feature",
        "feature_value",
        "phi",
        "base",
        "has_interactions"
    )


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features in each bundle by mean absolute attribution."""
    return explanations.importance(
        _load_valid_bundles(spark, data_dir), _BUNDLE_SERIES_KEYS
    )


def local_explanation(
    spark: SparkSession, data_dir: str, day: str = "2016-12-01"
) -> DataFrame:
    """Return each bundle's base value, feature contributions and resulting prediction for `day`."""
    return explanations.explain_step(
        _load_valid_bundles(spark, data_dir), _BUNDLE_SERIES_KEYS, date_to_step(day)
    )


def attribution_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's day-by-feature attribution matrix, ordered by importance, with daily predictions."""
    return _with_date_labels(
        explanations.heatmap(_load_valid_bundles(spark, data_dir), _BUNDLE_KEYS)
    )


def feature_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's value and attribution, with the value of its most strongly interacting feature."""
    return _with_date_labels(
        explanations.dependence(_load_valid_bundles(spark, data_dir), _BUNDLE_KEYS)
    )


def decision_paths(
    spark: SparkSession, data_dir: str, day: str = "2016-12-01", window_radius: int = 10
) -> DataFrame:
    """Return cumulative feature contributions to the predictions in a window around `day`."""
    return _with_date_labels(
        explanations.decision_paths_around(
            _load_valid_bundles(spark, data_dir),
            _BUNDLE_KEYS,
            date_to_step(day),
            window_radius,
        )
    )


def interaction_decision_paths(
    spark: SparkSession, data_dir: str, day: str = "2016-12-01", window_radius: int = 10
) -> DataFrame:
    """Return cumulative main and pairwise interaction effects for the predictions in a window around `day`."""
    return _with_date_labels(
        explanations.interaction_paths_around(
            _load_valid_bundles(spark, data_dir),
            _BUNDLE_KEYS,
            date_to_step(day),
            window_radius,
        )
    )


def interaction_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both values and the total interaction effect per day and feature pair (main effect for self-pairs)."""
    return _with_date_labels(
        explanations.interaction_rows(
            _load_valid_bundles(spark, data_dir), _BUNDLE_KEYS
        ).drop("entry", "base")
    )


def interaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the main effects and pairwise interactions in each bundle by mean strength."""
    return explanations.interaction_strengths(
        _load_valid_bundles(spark, data_dir), _BUNDLE_SERIES_KEYS
    )


def sample_explanations(
    spark: SparkSession, data_dir: str, n_samples: int = 100, seed: int = 0
) -> DataFrame:
    """Sample days with replacement from each bundle for a stacked attribution plot."""
    return _with_date_labels(
        explanations.sample_steps(
            _load_valid_bundles(spark, data_dir), _BUNDLE_KEYS, n_samples, seed
        )
    )


def explanation_similarity_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the days in each bundle by attribution similarity."""
    return _with_date_labels(
        explanations.similarity_order(
            _load_valid_bundles(spark, data_dir), _BUNDLE_KEYS
        )
    )


def explanation_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's days as complete-linkage dendrogram leaves; a large height marks a new cluster."""
    return _with_date_labels(
        explanations.dendrogram_order(
            _load_valid_bundles(spark, data_dir), _BUNDLE_KEYS
        )
    )
