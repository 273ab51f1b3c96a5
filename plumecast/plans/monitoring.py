"""Training job monitoring: tensor statistics, metrics and model promotion checks."""

from pyspark.sql import DataFrame, SparkSession

from plumecast.operators import registry, tensors
from plumecast.sources.tables import read_table


def tensor_step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recurrent layer weights and gradients at each saved step to detect stalled or diverging training."""
    return tensors.compute_step_statistics(read_table(spark, data_dir, "tensor_dumps"))


def weight_density_curves(
    spark: SparkSession, data_dir: str, points: int = 500
) -> DataFrame:
    """Compute a kernel density estimate for each recurrent weight tensor at each saved step."""
    return tensors.estimate_kernel_densities(
        read_table(spark, data_dir, "tensor_dumps"), "weight", points
    )


def gradient_normal_curves(
    spark: SparkSession, data_dir: str, points: int = 500
) -> DataFrame:
    """Fit a normal curve per recurrent gradient tensor and saved step to detect vanishing or exploding gradients."""
    return tensors.compute_normal_curves(
        read_table(spark, data_dir, "tensor_dumps"), "gradient", points
    )


def latest_run_metrics(
    spark: SparkSession, data_dir: str, name_contains: str = "forecaster-train"
) -> DataFrame:
    """Return the final quantile loss, train loss and RMSE of each deployment's latest completed training job."""
    return registry.get_latest_metrics(
        read_table(spark, data_dir, "training_jobs"), name_contains
    )


def promotion_gate(
    spark: SparkSession,
    data_dir: str,
    name_contains: str = "forecaster",
    max_rmse: float = 1,
) -> DataFrame:
    """Check whether each deployment's latest saved forecaster can be promoted, based on its training job's test RMSE."""
    models = read_table(spark, data_dir, "saved_models")
    jobs = read_table(spark, data_dir, "training_jobs")
    return registry.gate_latest_models(models, jobs, name_contains, max_rmse)


def best_tuned_model_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial and its model path for each hyperparameter search."""
    return registry.select_best_trials(read_table(spark, data_dir, "training_jobs"))
