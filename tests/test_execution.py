import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from plumecast import arrow
from plumecast.execution import repartition_by_input_size, materialize, skew_join
from plumecast.plans import gaps, grids, serving, signals, stored_runs
from plumecast.session import set_default_arrow_batch_size, get_shared_dir
from tests.building import write_tables


def physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join_and_distributes_hot_keys(spark, how):
    facts_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS found")
    joined_df = skew_join(facts_df, lookup_df, ["key"], salt_by=["id"], how=how)
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert {row[:3] for row in rows} == set(
        map(tuple, facts_df.join(lookup_df, "key", how).collect())
    )
    assert len(rows) == len({row.id for row in rows})
    assert len({row.task for row in rows if row.key == 0}) > 1


def test_skew_join_without_hot_keys(spark):
    assert (
        skew_join(spark.range(900), spark.range(500), ["id"], salt_by=["id"]).count()
        == 500
    )


def test_skew_join_is_lazy(spark):
    facts_df = spark.range(9).select(
        when(col("id") < 0, 0).otherwise(raise_error(lit("read"))).alias("id")
    )
    assert skew_join(facts_df, spark.range(5), ["id"], salt_by=["id"]).columns == ["id"]


def test_partition_count_scales_with_input_and_is_at_least_core_count(spark, tmp_path):
    spark.range(50_000).write.parquet(str(tmp_path / "table"))
    session = spark.newSession()
    assert (
        repartition_by_input_size(
            session.read.parquet(str(tmp_path / "table")), "id"
        ).rdd.getNumPartitions()
        == 4
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    assert (
        repartition_by_input_size(
            session.read.parquet(str(tmp_path / "table")), "id"
        ).rdd.getNumPartitions()
        > 15
    )
    assert (
        repartition_by_input_size(
            materialize(spark.range(0, 90, 1, 9)), "id"
        ).rdd.getNumPartitions()
        == 12
    )


def test_feature_view_distributes_wide_run_across_partitions(spark, tmp_path, capsys):
    csv_text = "\n".join(
        [",".join(["", *(f"O3_{n}" for n in range(400))]), "2016-01-01" + ",1" * 400]
    )
    view_df = stored_runs.feature_view(
        spark, write_tables(tmp_path, feature_files=[(1, "target", csv_text)])
    )
    assert "line_no" not in physical_plan(view_df, capsys)
    partition_ids = view_df.withColumn("task", spark_partition_id()).toPandas().task
    assert (
        len(partition_ids) == 400
        and partition_ids.nunique() > 2
        and partition_ids.value_counts().max() < 250
    )


def test_sum_partitions_uses_tree_aggregation_for_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(arrow, "_BYTES_PER_SUM", 1)

    def count_and_sum(batches):
        return sum((np.array([len(ids), ids.sum()]) for (ids,) in batches), np.zeros(2))

    assert arrow.sum_partitions(
        spark.range(0, 15, 1, 18), count_and_sum, 2
    ).tolist() == [15, 105]


def test_nested_arrays_round_trip_through_numpy():
    arrow_type = pa.list_(pa.list_(pa.float64()))
    column = pa.array([[[9.0]], [[1.0, None], [3.0, 4.0]], [], [[], []]], arrow_type)[
        1:
    ]
    assert arrow.numpy_to_arrow(
        [np.array(row) for row in arrow.to_numpy(column)], arrow_type
    ).equals(column)


def test_materialize_uses_configured_checkpoint_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_readings_are_pruned_and_partially_aggregated_before_shuffle(
    spark, network_dir, capsys
):
    plan = physical_plan(grids.series_catalog(spark, network_dir), capsys)
    assert "partial_sum" in plan and "PushedFilters: [IsNotNull(station)]" in plan
    assert "so2" not in plan and "reading_id" not in plan


@pytest.mark.parametrize(
    "job",
    [
        gaps.interpolate_akima,
        signals.tail_anomaly_signals,
        serving.forecast_vs_actual,
        stored_runs.feature_view,
    ],
)
def test_relational_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, odd_dir, capsys, job
):
    plan = physical_plan(job(spark, odd_dir), capsys)
    assert not [
        term
        for term in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
        if term in plan
    ]


def test_local_session_without_shared_dir_keeps_outputs_and_cleans_up_checkpoints(
    tmp_path,
):
    script = """
from plumecast.execution import materialize
from plumecast.session import build_session
from plumecast.storage import output_folder

spark = build_session(1, {"spark.driver.memory": "1g", "spark.driver.extraJavaOptions": ""})
output = output_folder(spark, None, "job", "data")
numbers = materialize(spark.range(3))
output.write_table("numbers", numbers)
assert output_folder(spark, None, "job", "data").path == output.path
"""
    isolated_env = os.environ | {
        "TMPDIR": str(tmp_path),
        "SPARK_CONF_DIR": str(tmp_path),
    }
    subprocess.run(
        [sys.executable, "-c", script],
        env=isolated_env,
        cwd=Path(__file__).parents[1],
        check=True,
    )
    (session_dir,) = tmp_path.glob("plumecast-*")
    assert list(session_dir.rglob("*.parquet")) and not list(session_dir.rglob("rdd-*"))


def test_default_arrow_batch_size_applies_only_when_unset(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default = spark.newSession()
    configured = spark.newSession()
    configured.conf.set(key, "32m")
    for session in (default, configured):
        set_default_arrow_batch_size(session)
    assert (default.conf.get(key), configured.conf.get(key)) == ("4m", "32m")
