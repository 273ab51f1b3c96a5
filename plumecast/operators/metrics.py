"""Forecast evaluation metrics for rows with `actual`, `low`, `median` and `high` columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, sqrt, try_divide, when

from plumecast.functions.numbers import stable_round, stable_sum

BOUNDS = ("low", "median", "high")


def interval_levels(confidence: Column) -> tuple[Column, Column, Column]:
    """Return the low, median and high quantile levels for a confidence level given in percent."""
    return (100.0 - confidence) / 200, lit(0.5), (100.0 + confidence) / 200


def is_within_interval() -> Column:
    """Return whether `actual` is within [`low`, `high`], or null if any of the three is null."""
    low, actual, high = (stable_round(col(name)) for name in ("low", "actual", "high"))
    return when(low.isNotNull() & high.isNotNull(), (low <= actual) & (actual <= high))


def rmse() -> Column:
    """Compute the root mean squared error of the median forecast over rows with a non-null `actual`."""
    error = col("median") - col("actual")
    return sqrt(try_divide(stable_sum(error * error), count(error)))


def mean_wql(levels: Sequence[Column | float]) -> Column:
    """Compute the mean weighted quantile loss: twice the mean pinball loss, normalized by the absolute actual values."""
    errors = [col("actual") - col(name) for name in BOUNDS]
    loss = sum(
        greatest(error * level, error * (level - 1))
        for error, level in zip(errors, levels)
    ) / len(BOUNDS)
    return try_divide(2 * stable_sum(loss), stable_sum(F.abs("actual")))
