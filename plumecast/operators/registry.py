"""Queries over the listings of training jobs and saved models.

The latest and best rows are selected with `max_by` and `min_by` on structs. Partial aggregation keeps
one candidate per group in each task, so skew towards one deployment adds no cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    get,
    length,
    lit,
    max_by,
    min_by,
    position,
    struct,
    substr,
    substring_index,
    when,
)

from plumecast.execution import skew_join
from plumecast.functions.numbers import finite
from plumecast.settings import METRIC_NAMES

# Path of the model artifact, relative to <output_path>/<job_name>.
MODEL_FILE = "output/model.tar.gz"


def final_metric(name: Column | str) -> Column:
    """Return the value of the first `final_metrics` entry with this name, or null if missing or non-finite."""
    matches = F.filter("final_metrics", lambda metric: metric["metric_name"] == name)
    return finite(get(matches, 0)["metric_value"])


def _latest_per_deployment(
    df: DataFrame, name_col: str, *columns: Column | str
) -> DataFrame:
    latest = max_by(
        struct(name_col, "created_at", *columns), struct("created_at", name_col)
    )
    return (
        df.groupBy("deployment_id")
        .agg(latest.alias("latest"))
        .select("deployment_id", "latest.*")
    )


def get_latest_metrics(jobs: DataFrame, name_filter: str) -> DataFrame:
    """Return the final metrics of each deployment's latest completed job whose name contains `name_filter`."""
    completed = jobs.filter(
        (col("status") == "Completed") & col("job_name").contains(name_filter)
    )
    return _latest_per_deployment(
        completed,
        "job_name",
        *(final_metric(name).alias(column) for column, name in METRIC_NAMES.items())
    )


def gate_latest_models(
    models: DataFrame, jobs: DataFrame, name_filter: str, max_rmse: float
) -> DataFrame:
    """Flag each deployment's latest matching model as `promoted` if its training job's RMSE is below `max_rmse`.

    The job name is parsed from the model's artifact URL.
    """
    prefix = concat("output_path", lit("/"))
    start = position(prefix, "model_data_url")
    job_name = when(
        start > 0,
        substring_index(substr("model_data_url", start + length(prefix)), "/", 1),
    )
    latest = _latest_per_deployment(
        models.filter(col("model_name").contains(name_filter)),
        "model_name",
        job_name.alias("job_name"),
    )
    job_metrics = jobs.select(
        "job_name", final_metric(METRIC_NAMES["rmse"]).alias("rmse")
    )
    return skew_join(
        latest, job_metrics, ["job_name"], salt_by=["deployment_id"], how="left"
    ).select(
        "deployment_id",
        "model_name",
        "job_name",
        "rmse",
        (col("rmse") < max_rmse).eqNullSafe(True).alias("promoted"),
    )


def select_best_trials(jobs: DataFrame) -> DataFrame:
    """Return the completed trial with the lowest objective value in each tuning job, with its model path."""
    trials = (
        jobs.filter("tuning_job IS NOT NULL AND status = 'Completed'")
        .withColumn("objective_value", final_metric(col("objective")))
        .filter("objective_value IS NOT NULL")
    )
    model_path = concat_ws("/", "output_path", "job_name", lit(MODEL_FILE)).alias(
        "model_path"
    )
    sort_key = struct("objective_value", "created_at", "job_name")
    best_trial = min_by(
        struct("job_name", "objective", "objective_value", model_path), sort_key
    )
    tuning_jobs = trials.groupBy("deployment_id", "tuning_job").agg(
        count("*").alias("n_trials"), best_trial.alias("best")
    )
    return tuning_jobs.select("deployment_id", "tuning_job", "n_trials", "best.*")
