"""Integer time indexing.

Operators represent time as *steps*: consecutive integer indices of hours, days, weeks or months. This lets
them work at any frequency, unaffected by time zones or daylight saving time.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    explode,
    expr,
    floor,
    hour,
    last_day,
    lit,
    month,
    sequence,
    unix_date,
    year,
)

FREQUENCIES = ("H", "D", "W", "M")

_EPOCH = datetime.date(1970, 1, 1)
_EPOCH_WEEKDAY = _EPOCH.weekday()


def time_to_step(time: Column, frequency: str = "D") -> Column:
    """Convert a date or timezone-naive timestamp to the index of its period. Weeks start on Monday."""
    day = time.cast("date")
    match frequency:
        case "H":
            return unix_date(day) * 24 + hour(time.cast("timestamp_ntz"))
        case "D":
            return unix_date(day)
        case "W":
            return floor((unix_date(day) + _EPOCH_WEEKDAY) / 7).cast("int")
        case "M":
            return year(day) * 12 + month(day) - 1
    raise ValueError(f"frequency must be one of {FREQUENCIES}, not {frequency!r}")


def step_to_label(step: Column, frequency: str = "D") -> Column:
    """Convert a step to its label: the start timestamp for hourly steps, otherwise the period's end date."""
    match frequency:
        case "H":
            return expr("TIMESTAMP_NTZ '1970-01-01'") + step * expr("INTERVAL 1 HOUR")
        case "D":
            return date_from_unix_date(step)
        case "W":
            return date_from_unix_date(step * 7 + 6 - _EPOCH_WEEKDAY)
        case "M":
            return last_day(add_months(lit(_EPOCH), step - _EPOCH.year * 12))
    raise ValueError(f"frequency must be one of {FREQUENCIES}, not {frequency!r}")


def time_column_name(frequency: str) -> str:
    """Return the name of the output time column for this frequency."""
    return {"H": "hour_start", "D": "day"}.get(frequency, "period_end")


def step_label_column(frequency: str = "D") -> Column:
    """Convert the `step` column to the output time column."""
    return step_to_label(col("step"), frequency).alias(time_column_name(frequency))


def date_to_step(day: datetime.date | str) -> int:
    """Convert a date or yyyy-MM-dd string to a daily step."""
    return (datetime.date.fromisoformat(str(day)) - _EPOCH).days


@dataclass(frozen=True)
class Calendar:
    """A range of steps from `first` to `last`, inclusive."""

    first: int
    last: int

    @property
    def length(self) -> int:
        return max(0, self.last - self.first + 1)

    def extended(self, num_steps: int) -> "Calendar":
        return Calendar(self.first, self.last + num_steps)

    def steps(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per `step`."""
        return spark.range(self.first, self.last + 1, numPartitions=1).selectExpr(
            "int(id) AS step"
        )


@dataclass(frozen=True)
class Folds:
    """A train/test split that holds out the end of a time series.

    The training cutoff is followed by `count` test folds of `horizon` steps each, then one more horizon that
    remains unseen. Methods take the last observed step as `last`, either an integer or a column.
    """

    horizon: int = 15
    count: int = 3

    def __post_init__(self) -> None:
        if self.horizon < 1 or self.count < 1:
            raise ValueError(
                f"horizon and count must be at least 1, not {self.horizon} and {self.count}"
            )

    def train_end[T: (int, Column)](self, last: T) -> T:
        """Return the last step of the training period."""
        return last - (self.count + 1) * self.horizon

    def fold_end(self, last: int | Column, fold: Column) -> Column:
        """Return the last step of a fold. Folds are numbered from 1."""
        return self.train_end(last) + fold * self.horizon

    def first_forecast_origin[T: (int, Column)](self, last: T) -> T:
        """Return the earliest step that a user can choose as the forecast origin."""
        return last - self.count * self.horizon + 1

    def last_context_start[T: (int, Column)](self, last: T, context_length: int) -> T:
        """Return the latest history start that leaves a full context window for every valid forecast origin."""
        return last - self.count * self.horizon - context_length

    def numbers(self) -> Column:
        """Return a `fold` column that explodes into one row per fold, from 1 to `count`."""
        return explode(sequence(lit(1), lit(self.count))).alias("fold")
