"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from plumecast.execution import materialize, skew_join
from plumecast.storage import scratch_folder

_SALTS = 4096


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (the smallest reachable node), given edges between `node` and `other`.

    The smallest node of each component is omitted. The edge count never grows, a chain of n nodes takes about
    log n iterations, and each iteration is checkpointed to shared storage. To avoid skew, the edges of
    high-degree nodes are either aggregated map-side or salted.
    """
    edges = input_edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    )
    with scratch_folder(input_edges.sparkSession) as scratch:
        edges = scratch.write_table(
            "links", _small_star(edges.distinct().withColumn("moved", lit(False)))
        )
        for iteration in count():
            edges = scratch.write_table(
                f"step-{iteration}", _small_star(_large_star(edges))
            )
            if edges.agg(bool_or("moved")).first()[0] is not True:
                return materialize(
                    edges.select("node", col("parent").alias("component"))
                )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .withColumnRenamed("node", "parent")
    )
    return (
        skew_join(
            edges.drop("moved"),
            min_parents,
            ["parent"],
            salt_by=["node", "via"],
            how="left",
        )
        .groupBy("node", coalesce("lowest", "parent").alias("parent"))
        .agg(bool_or(col("lowest").isNotNull()).alias("moved"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and connect each of its other parents to a smaller one.

    The minimum is computed in two stages: within each salt bucket, then across the bucket minima. Many nodes may
    emit the same new edge, so `via` records the emitting node to let these duplicates be distributed across tasks.
    """

    def salted_min(col_name: str, salt: Column) -> Column:
        return F.min(col_name).over(Window.partitionBy("node", salt))

    is_not_min = col("parent") != col("lowest")
    salted_edges = edges.withColumn(
        "lowest", salted_min("parent", pmod(xxhash64("parent"), lit(_SALTS)))
    )
    return salted_edges.withColumn(
        "lowest", salted_min("lowest", when(is_not_min, col("parent")))
    ).select(
        when(is_not_min, col("parent")).otherwise(col("node")).alias("node"),
        col("lowest").alias("parent"),
        col("node").alias("via"),
        (col("moved") | is_not_min).alias("moved"),
    )
