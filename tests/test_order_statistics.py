"""Test percentiles, inversion counts and linkage against full-sort and pairwise references."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from plumecast.operators.concordance import count_inversions
from plumecast.operators.linkage import complete_linkage_order
from plumecast.operators.order_statistics import exact_percentiles
from plumecast.plans import bundles, profiling, sql
from tests.building import write_tables
from tests.comparing import run_sql


@pytest.mark.parametrize("buckets", [16, 1024])
def test_exact_percentiles_match_numpy(spark, buckets):
    rng = np.random.default_rng(0)
    levels = [0, 0.25, 0.5, 0.999, 1]
    groups = {
        "busy": rng.lognormal(0, 2, 50_000),
        "ties": rng.integers(0, 3, 1000).astype(float),
        "one": np.array([7.0]),
        "extreme": np.array(
            [-1.7e308, -1.0, 0.0, 5e-324, 1e-323, 1.0, np.nextafter(1, 2), 2.0, 1.7e308]
        ),
    }
    table = pa.concat_tables(
        pa.table({"key": [key] * len(values), "value": values})
        for key, values in groups.items()
    )
    rows = exact_percentiles(
        spark.createDataFrame(table), ["key"], levels, buckets
    ).collect()
    assert {row.key: row.n for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        assert_allclose(
            row.percentiles, np.quantile(groups[row.key], levels), rtol=1e-12
        )


@pytest.mark.parametrize("size", [0, 1, 2, 33, 300])
@pytest.mark.parametrize("distinct", [1, 3, 1000])
def test_inversion_count_matches_brute_force(size, distinct):
    values = np.random.default_rng(size).integers(0, distinct, size) / 7
    assert count_inversions(values) == sum(
        a > b for a, b in itertools.combinations(values, 2)
    )


def test_kendall_tau_matches_worked_example(spark, tmp_path):
    readings = [
        (day, f"{day}/1/2019", "a", *pair)
        for day, pair in enumerate(zip([1, 2, 2, 3], [1, 3, 2, 2]), 1)
    ]
    rows = sorted(
        profiling.target_concordance(
            spark, write_tables(tmp_path, readings=readings)
        ).collect()
    )
    assert rows[0] == ("a", "NO2", "O3", 4, 3, 1, 1, 1, 0.4)
    assert [row[3:] for row in rows[1:]] == [(0, 0, 0, 0, 0, None)] * 5


def reference_agglomerative_clustering(vectors):
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2).round(9)
    clusters = [[i] for i in range(len(vectors))]
    heights = np.full(len(vectors), np.nan)
    while len(clusters) > 1:
        height, left, right = min(
            (distances[a][:, b].max(), a, b)
            for a, b in itertools.combinations(clusters, 2)
        )
        heights[right[0]] = height
        left += clusters.pop(clusters.index(right))
    return np.argsort(clusters[0]) + 1, heights


@pytest.mark.parametrize("seed", range(12))
def test_complete_linkage_matches_reference_including_ties(seed):
    vectors = (
        np.random.default_rng(seed).integers(0, 2 + seed % 4 * 2, (1 + 4 * seed, 2))
        / 10
    )
    assert_array_equal(
        complete_linkage_order(vectors), reference_agglomerative_clustering(vectors)
    )


def test_builds_dendrogram_for_each_bundle(spark, sample_dir):
    result = (
        bundles.explanation_dendrogram(spark, sample_dir)
        .toPandas()
        .set_index(["bundle_id", "day"])
        .sort_index()
    )
    attributions = run_sql(
        sql.load_query("load_attribution_bundles"), sample_dir
    ).to_pandas()
    vectors = (
        attributions.pivot(index=["bundle_id", "day"], columns="feature", values="phi")
        .fillna(0)
        .sort_index()
    )
    assert result.index.equals(vectors.index)
    for bundle_id in vectors.groupby("bundle_id").size().nsmallest(6).index:
        assert_allclose(
            result.loc[bundle_id].T,
            reference_agglomerative_clustering(vectors.loc[bundle_id].to_numpy()),
            atol=1e-9,
        )
