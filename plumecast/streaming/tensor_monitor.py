"""Monitor recurrent-layer tensors as training jobs save them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when
from pyspark.sql.streaming import StreamingQuery

from plumecast.operators.tensors import compute_step_statistics
from plumecast.storage import Folder, UpsertTable
from plumecast.streaming.batches import start_table_stream

# Only active training jobs emit tensors, so each batch affects only a few of these buckets.
_JOB_BUCKETS = 16


def _table(output: Folder) -> UpsertTable:
    return UpsertTable(
        output,
        "job_name string, tensor_name string, kind string, n_steps bigint, last_step bigint, first_bad_step bigint, "
        "earliest struct<step: bigint, variance: double>, latest struct<step: bigint, variance: double>",
        keys=("job_name", "tensor_name", "kind"),
        merges={
            "n_steps": F.sum("n_steps"),
            "last_step": F.max("last_step"),
            "first_bad_step": F.min("first_bad_step"),
            "earliest": F.min("earliest"),
            "latest": F.max("latest"),
        },
        partition=pmod(F.hash("job_name"), lit(_JOB_BUCKETS)),
    )


def start_tensor_monitor(
    dumps: DataFrame, output: Folder, interval: str | None = None
) -> StreamingQuery:
    """Track each tensor's steps, first and last variance, and first step with a non-finite element.

    Dumps may arrive out of order. The streaming state holds only the keys of the dumps seen so far.
    """
    table = _table(output)

    def summarize_batch(step_stats: DataFrame) -> DataFrame:
        step_variance = when(col("variance").isNotNull(), struct("step", "variance"))
        per_step_cols = {
            "n_steps": lit(1),
            "last_step": col("step"),
            "first_bad_step": when(col("n_bad") > 0, col("step")),
            "earliest": step_variance,
            "latest": step_variance,
        }
        agg_exprs = [agg_expr.alias(name) for name, agg_expr in table.merges.items()]
        return (
            step_stats.withColumns(per_step_cols).groupBy(*table.keys).agg(*agg_exprs)
        )

    return start_table_stream(
        table, compute_step_statistics(dumps), summarize_batch, interval
    )


def read_tensor_monitor(output: Folder) -> DataFrame:
    """Read the current summary for each job and tensor."""
    table = _table(output)
    variance_exprs = (
        "earliest.variance AS first_variance",
        "latest.variance AS last_variance",
    )
    return table.read().selectExpr(
        *table.keys, "n_steps", "last_step", *variance_exprs, "first_bad_step"
    )
