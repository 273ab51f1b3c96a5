"""Views over newly computed or stored explanations.

An *explanation* is a single row describing one series, with N steps starting at `first_step` and F `features`:
`bases` (N), `phis` and `feature_values` (N by F), and optionally `interactions` (N by F by F). Each view is
computed within that row and then exploded, so no joins are needed. `keys` lists the columns that
identify an explanation and are passed through to the output.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from plumecast.arrow import map_rows
from plumecast.execution import repartition_by_input_size, evaluate_once
from plumecast.functions.arrays import array_mean, array_sum, indices
from plumecast.functions.numbers import stable_round
from plumecast.operators.linkage import complete_linkage_order
from plumecast.operators.series import unpack_series


def _prediction(base: Column, phis: Column) -> Column:
    return base + array_sum(phis)


def _feature_order(scores: Column) -> Column:
    """Return the feature indices sorted by ascending score, then by name."""
    entries = transform(
        scores,
        lambda score, i: struct(
            score.alias("measure"), col("features")[i], i.alias("index")
        ),
    )
    return sort_array(entries)["index"]


def _with_importances(explanations: DataFrame, descending: bool = True) -> DataFrame:
    """Add `importances` (mean absolute attribution per feature) and `order` (feature indices sorted by importance)."""
    importances = transform(
        "features", lambda name, i: array_mean(col("phis"), lambda row: F.abs(row[i]))
    )
    sort_keys = transform(
        "importances",
        lambda importance: stable_round(-importance if descending else importance),
    )
    return evaluate_once(
        evaluate_once(explanations, "importances", importances),
        "order",
        _feature_order(sort_keys),
    )


def _reorder_by_importance(array_col: str) -> Column:
    return transform("order", lambda index: col(array_col)[index])


def _present_columns(explanations: DataFrame, **aliases: str) -> dict[str, str]:
    return {
        array_col: alias
        for array_col, alias in aliases.items()
        if array_col in explanations.columns
    }


def with_predictions(explanations: DataFrame) -> DataFrame:
    """Add `predictions`: each step's base value plus the sum of its attributions."""
    return explanations.withColumn(
        "predictions", zip_with("bases", "phis", _prediction)
    )


def attribution_rows(explanations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return feature_value, phi and base per step and feature, plus y, prediction and standard_error if present."""
    step_cols = _present_columns(
        explanations, bases="base", ys="y", predictions="prediction"
    )
    feature_cols = _present_columns(
        explanations,
        feature_values="feature_value",
        phis="phi",
        standard_errors="standard_error",
    )
    steps_df = unpack_series(
        explanations, *step_cols, *feature_cols, keep=[*keys, "features"]
    )
    exploded_df = steps_df.select(
        *keys, "step", *step_cols, inline(arrays_zip("features", *feature_cols))
    )
    return exploded_df.withColumnsRenamed(
        {"features": "feature"} | step_cols | feature_cols
    )


def importance(explanations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each feature's mean absolute attribution and rank (`place`), where 1 is the most important."""
    ranked_df = _with_importances(explanations).select(
        "*", posexplode("order").alias("rank", "i")
    )
    return ranked_df.selectExpr(
        *keys,
        "features[i] AS feature",
        "importances[i] AS importance",
        "rank + 1 AS place",
    )


def _filter_covering_step(explanations: DataFrame, step: int) -> DataFrame:
    anchored_df = explanations.withColumn("anchor", step - col("first_step"))
    return anchored_df.filter("anchor >= 0 AND anchor < size(bases)")


def explain_step(explanations: DataFrame, keys: Sequence[str], step: int) -> DataFrame:
    """Return each feature's value, attribution, direction and rank at `step`, with the base value and prediction."""
    step_df = _filter_covering_step(explanations, step).selectExpr(
        *keys,
        "features",
        "bases[anchor] AS base",
        "phis[anchor] AS phis",
        "feature_values[anchor] AS values",
    )
    step_df = step_df.withColumn("prediction", _prediction(col("base"), col("phis")))
    order = _feature_order(transform("phis", lambda phi: -F.abs(phi)))
    return step_df.select("*", posexplode(order).alias("rank", "i")).selectExpr(
        *keys,
        "features[i] AS feature",
        "values[i] AS feature_value",
        "phis[i] AS phi",
        "base",
        "prediction",
        "CASE WHEN phis[i] > 0 THEN 'up' WHEN phis[i] < 0 THEN 'down' ELSE 'none' END AS direction",
        "rank + 1 AS place",
    )


def heatmap(explanations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each step's features and attributions sorted by importance, with the base value and prediction."""
    ordered_df = _with_importances(explanations).withColumn(
        "features", _reorder_by_importance("features")
    )
    steps_df = unpack_series(
        ordered_df, "phis", "bases", keep=[*keys, "features", "order"]
    )
    steps_df = steps_df.select(
        *keys,
        "step",
        "features",
        _reorder_by_importance("phis").alias("phis"),
        col("bases").alias("base"),
    )
    return steps_df.withColumn("prediction", _prediction(col("base"), col("phis")))


def dependence(explanations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the value, attribution and strongest interaction `partner` per step and feature."""

    def find_strongest_partner(name: Column, i: Column) -> Column:
        sort_keys = transform(
            "features",
            lambda _, j: stable_round(
                -array_mean(col("interactions"), lambda m: F.abs(m[i][j]))
            ),
        )
        return when(
            col("interactions").isNotNull(),
            get(array_remove(_feature_order(sort_keys), i), 0),
        )

    partners_df = evaluate_once(
        explanations, "partners", transform("features", find_strongest_partner)
    )
    steps_df = unpack_series(
        partners_df, "feature_values", "phis", keep=[*keys, "features", "partners"]
    )
    return steps_df.select(
        "*", posexplode("partners").alias("own", "other")
    ).selectExpr(
        *keys,
        "step",
        "features[own] AS feature",
        "feature_values[own] AS feature_value",
        "phis[own] AS phi",
        "features[other] AS partner",
        "feature_values[other] AS partner_value",
    )


def _around(
    explanations: DataFrame, step: int, radius: int, *array_cols: str
) -> DataFrame:
    start = greatest(col("anchor") - radius, lit(0))
    slices = {
        name: F.slice(name, start + 1, col("anchor") + radius - start)
        for name in array_cols
    }
    return _filter_covering_step(explanations, step).withColumns(
        slices | {"first_step": col("first_step") + start}
    )


def decision_paths_around(
    explanations: DataFrame, keys: Sequence[str], step: int, radius: int = 10
) -> DataFrame:
    """Return cumulative predictions, least important feature first, for the steps in [step - radius, step + radius)."""
    sliced_df = _around(explanations, step, radius, "bases", "phis")
    steps_df = unpack_series(
        _with_importances(sliced_df, descending=False),
        "bases",
        "phis",
        keep=[*keys, "features", "order"],
    )
    paths_df = steps_df.withColumn("phis", _reorder_by_importance("phis")).select(
        "*", posexplode("order").alias("rank", "i")
    )
    running_total = _prediction(col("bases"), F.slice("phis", 1, col("rank") + 1))
    return paths_df.withColumn("running", running_total).selectExpr(
        *keys,
        "step",
        "features[i] AS feature",
        "rank + 1 AS path_step",
        "phis[rank] AS phi",
        "running",
    )


def _with_pairs(explanations: DataFrame, by_name: bool) -> DataFrame:
    """Filter to explanations with interactions and add `pairs` of feature indices (a, b), a <= b by name or index."""
    predicate = "features[a] <= features[b]" if by_name else "a <= b"
    partners_sql = f"filter(sequence(0, size(features) - 1), b -> {predicate})"
    pairs = expr(
        f"flatten(transform(features, (name, a) -> transform({partners_sql}, b -> struct(a AS a, b AS b))))"
    )
    return evaluate_once(
        explanations.filter("interactions IS NOT NULL"), "pairs", pairs
    )


def interaction_rows(
    explanations: DataFrame, keys: Sequence[str], by_name: bool = True
) -> DataFrame:
    """Return one row per step and feature pair, including self-pairs.

    The features in a pair are ordered by name if `by_name` is set, otherwise by index. `entry` is the interaction
    matrix entry. `effect` is the pair's total effect, which the matrix splits equally between two symmetric entries.
    """
    optional_cols = _present_columns(explanations, ys="y", predictions="prediction")
    array_cols = ["interactions", "feature_values", "bases", *optional_cols]
    steps_df = unpack_series(
        _with_pairs(explanations, by_name),
        *array_cols,
        keep=[*keys, "features", "pairs"],
    )
    return steps_df.select("*", inline("pairs")).selectExpr(
        *keys,
        "step",
        "features[a] AS feature_a",
        "features[b] AS feature_b",
        "feature_values[a] AS value_a",
        "feature_values[b] AS value_b",
        "interactions[a][b] AS entry",
        "interactions[a][b] * IF(a = b, 1, 2) AS effect",
        "bases AS base",
        *(f"{array_col} AS {alias}" for array_col, alias in optional_cols.items()),
    )


def interaction_strengths(explanations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each feature pair's mean absolute total effect and rank (`place`), where 1 is the strongest."""

    def score_pair(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        strength = array_mean(col("interactions"), lambda m: F.abs(m[a][b])) * when(
            a == b, 1
        ).otherwise(2)
        name_cols = col("features")[a].alias("feature_a"), col("features")[b].alias(
            "feature_b"
        )
        return struct(*name_cols, (a == b).alias("is_main"), strength.alias("strength"))

    scored_pairs = transform("pairs", score_pair)
    ranking = sort_array(
        transform(
            scored_pairs,
            lambda pair: struct(stable_round(-pair["strength"]), pair.alias("pair")),
        )
    )
    ranked_df = _with_pairs(explanations, by_name=True).select(
        *keys, posexplode(ranking["pair"]).alias("rank", "pair")
    )
    return ranked_df.selectExpr(*keys, "pair.*", "rank + 1 AS place")


def interaction_paths_around(
    explanations: DataFrame, keys: Sequence[str], step: int, radius: int = 10
) -> DataFrame:
    """Return paths like `decision_paths_around`, built from main effects and total pairwise effects.

    All paths start from the base value of the explanation's first step.
    """

    def compute_effect(matrix: Column, pair: Column) -> Column:
        return matrix[pair["a"]][pair["b"]] * when(pair["a"] == pair["b"], 1).otherwise(
            2
        )

    def score_pair(pair: Column) -> Column:
        strength = stable_round(
            array_mean(
                col("interactions"), lambda matrix: F.abs(compute_effect(matrix, pair))
            )
        )
        name_cols = (
            col("features")[pair[side]].alias(f"feature_{side}") for side in "ab"
        )
        return struct(strength, struct(*name_cols).alias("names"), pair.alias("pair"))

    sliced_df = _around(
        explanations.withColumn("base", col("bases")[0]), step, radius, "interactions"
    )
    ordered_df = evaluate_once(
        _with_pairs(sliced_df, by_name=True),
        "order",
        sort_array(transform("pairs", score_pair)),
    )
    steps_df = unpack_series(ordered_df, "interactions", keep=[*keys, "base", "order"])
    effects = transform(
        "order.pair", lambda pair: compute_effect(col("interactions"), pair)
    )
    paths_df = steps_df.withColumn("effects", effects).select(
        "*", posexplode("order").alias("rank", "entry")
    )
    return paths_df.withColumn(
        "running", _prediction(col("base"), F.slice("effects", 1, col("rank") + 1))
    ).selectExpr(
        *keys,
        "step",
        "entry.names.*",
        "rank + 1 AS path_step",
        "effects[rank] AS effect",
        "running",
    )


def sample_steps(
    explanations: DataFrame, keys: Sequence[str], draws: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to `draws` steps per explanation with replacement. Deterministic for a given seed and keys."""
    num_steps = size("bases")
    draws_df = explanations.withColumn(
        "index", explode(indices(least(num_steps, lit(draws))))
    )
    return draws_df.withColumn(
        "offset", pmod(xxhash64(lit(seed), *keys, "index"), num_steps).cast("int")
    ).selectExpr(
        *keys,
        "index + 1 AS draw",
        "first_step + offset AS step",
        "bases[offset] AS base",
        "phis[offset] AS phis",
        "feature_values[offset] AS feature_values",
    )


def similarity_order(explanations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each step's `score` on the first principal component of the attributions and its `position` by score."""

    def project(phis: list) -> tuple:
        vectors = np.array(phis) - phis[0]
        vectors -= vectors.mean(axis=0)
        component = np.linalg.eigh(vectors.T @ vectors)[1][:, -1]
        scores = (
            vectors
            @ (component * np.sign(component[np.abs(component).round(12).argmax()]))
            + 0.0
        )
        return scores, np.argsort(np.argsort(scores.round(9), kind="stable")) + 1

    output_schema = "score array<double>, position array<int>"
    projected_df = map_rows(
        explanations,
        project,
        reads=["phis"],
        returns=output_schema,
        keep=[*keys, "first_step"],
    )
    return unpack_series(projected_df, "score", "position", keep=keys)


def dendrogram_order(explanations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster steps hierarchically by their attributions. Return each step's leaf `position` in the dendrogram
    and the `height` at which it merges with the preceding leaf.
    """
    output_schema = "position array<int>, height array<double>"
    repartitioned_df = repartition_by_input_size(
        explanations.select(*keys, "first_step", "phis"), *keys
    )
    clustered_df = map_rows(
        repartitioned_df,
        complete_linkage_order,
        reads=["phis"],
        returns=output_schema,
        keep=[*keys, "first_step"],
    )
    return unpack_series(clustered_df, "position", "height", keep=keys)
