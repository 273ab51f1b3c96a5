"""Resampling of raw readings to one mean per station, target and period."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from plumecast.calendars import Calendar, step_to_label, time_to_step
from plumecast.execution import repartition_for_memory, materialize_leanly
from plumecast.functions.numbers import stable_sum
from plumecast.operators.series import SERIES_KEYS, with_knots
from plumecast.settings import TARGETS


def aggregate_period_means(
    observations: DataFrame,
    frequency: str = "D",
    targets: Mapping[str, str] = TARGETS,
    min_parts: int = 1,
) -> DataFrame:
    """Aggregate readings by station and `step`, returning `mean_i` and `n_i` for each target index i.

    This is the only stage that processes raw readings. The shuffle key includes the period to avoid skew: even a
    station that produces a third of all readings is distributed across all tasks.

    Hourly and daily keys can be as numerous as the readings, so map-side aggregation could hold an entire input split
    in a hash table. To avoid this, they are first repartitioned by the same key into at least `min_parts` partitions.
    """
    readings_df = observations.withColumn(
        "step", time_to_step(col("ts" if frequency == "H" else "day"), frequency)
    )
    if frequency in ("H", "D"):
        readings_df = repartition_for_memory(
            readings_df, "station", "step", at_least=min_parts
        )
    return readings_df.groupBy("station", "step").agg(
        *(
            (stable_sum(col(name)) / count(name)).alias(f"mean_{i}")
            for i, name in enumerate(targets.values())
        ),
        *(count(name).alias(f"n_{i}") for i, name in enumerate(targets.values())),
    )


def unpivot_period_means(periods: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Unpivot period means to long format: station, target, step, `value` and `n`."""
    target_structs = [
        struct(
            lit(target).alias("target"), expr(f"mean_{i} AS value"), expr(f"n_{i} AS n")
        )
        for i, target in enumerate(targets)
    ]
    return periods.select("station", "step", inline(array(*target_structs))).select(
        *SERIES_KEYS, "step", "value", "n"
    )


@dataclass(frozen=True)
class Panel:
    """Resampled measurements.

    `stations` has one row per station, with the `aggregate_period_means` columns as arrays sorted by step.
    """

    stations: DataFrame
    targets: tuple[str, ...]
    frequency: str

    @classmethod
    def of(cls, periods: DataFrame, targets: Sequence[str], frequency: str) -> "Panel":
        """Group `aggregate_period_means` output by station. Each station has at most one entry per calendar step."""
        columns = periods.drop("station").columns
        timeline = sort_array(collect_list(struct(*columns))).alias("timeline")
        stations_df = (
            repartition_for_memory(periods, "station").groupBy("station").agg(timeline)
        )
        return cls(
            stations_df.selectExpr(
                "station", *(f"timeline.{name}" for name in columns)
            ),
            tuple(targets),
            frequency,
        )

    def materialized(self) -> tuple["Panel", Calendar]:
        """Materialize the panel to avoid rescanning the readings, and return it with the calendar it spans."""
        panel = replace(self, stations=materialize_leanly(self.stations))
        return panel, panel.calendar(self.frequency)

    def calendar(self, frequency: str) -> Calendar:
        """Return the calendar at `frequency` from the earliest to the latest reading across all stations."""
        bounds = expr("min(step[0])"), expr("max(element_at(step, -1))")
        first, last = self.stations.select(
            *(
                time_to_step(step_to_label(bound, self.frequency), frequency)
                for bound in bounds
            )
        ).first()
        return Calendar(0, -1) if first is None else Calendar(first, last)

    def coarsened(self, frequency: str) -> "Panel":
        """Downsample to a lower frequency, weighting means by their counts so every measurement contributes equally."""
        target_indices = range(len(self.targets))
        step = time_to_step(
            step_to_label(col("step"), self.frequency), frequency
        ).alias("step")
        means = [
            (stable_sum(expr(f"mean_{i} * n_{i}")) / F.sum(f"n_{i}")).alias(f"mean_{i}")
            for i in target_indices
        ]
        counts = [F.sum(f"n_{i}").alias(f"n_{i}") for i in target_indices]
        return Panel.of(
            self._periods().groupBy("station", step).agg(*means, *counts),
            self.targets,
            frequency,
        )

    def series(self) -> DataFrame:
        """Return the series table with `knots`: the (step, value) structs of non-null periods, sorted by step."""
        knots = expr("filter(arrays_zip(step, value), knot -> knot.value IS NOT NULL)")
        return with_knots(
            unpivot_period_means(self.stations, self.targets), knots
        ).drop("step", "value", "n")

    def cells(self, calendar: Calendar | None = None) -> DataFrame:
        """Return the mean `value` and count `n` per station, target and step, covering all of `calendar` if given."""
        return unpivot_period_means(self._periods(calendar), self.targets)

    def rows(self, calendar: Calendar | None = None) -> DataFrame:
        """Return a `values` array of target means per station and step, covering all of `calendar` if given."""
        means_sql = ", ".join(f"mean_{i}" for i in range(len(self.targets)))
        return self._periods(calendar).selectExpr(
            "station", "step", f"array({means_sql}) AS values"
        )

    def _periods(self, calendar: Calendar | None = None) -> DataFrame:
        # All downstream windows and aggregations by station or series reuse this partitioning.
        stations_df = repartition_for_memory(self.stations, "station")
        target_indices = range(len(self.targets))
        array_cols = stations_df.drop("station").columns
        if calendar is None:
            return stations_df.select("station", inline(arrays_zip(*array_cols)))
        # Explode each period to cover the missing steps before the next one, avoiding a join against a full grid.
        next_steps = expr(
            f"array_append(slice(step, 2, size(step)), {calendar.last + 1}) AS following"
        )
        periods_df = stations_df.select(
            "station",
            expr("step[0] AS first"),
            inline(arrays_zip(*array_cols, next_steps)),
        )
        grid_steps = expr(
            f"explode(sequence(IF(step = first, {calendar.first}, step), following - 1))"
        )
        return periods_df.withColumn("grid_step", grid_steps).selectExpr(
            "station",
            "grid_step AS step",
            *(
                f"IF(grid_step = step, mean_{i}, NULL) AS mean_{i}"
                for i in target_indices
            ),
            *(f"IF(grid_step = step, n_{i}, 0) AS n_{i}" for i in target_indices),
        )


def resample(
    observations: DataFrame, frequency: str = "D", targets: Mapping[str, str] = TARGETS
) -> Panel:
    """Resample observations to hourly, daily, weekly or monthly means per station and target."""
    return Panel.of(
        aggregate_period_means(observations, frequency, targets),
        list(targets),
        frequency,
    )


def array_to_target_columns(
    array_col: str, targets: Mapping[str, str] = TARGETS
) -> list[Column]:
    """Split an array with one element per target into one column per target."""
    return [col(array_col)[i].alias(name) for i, name in enumerate(targets.values())]


def unpivot_observations(
    observations: DataFrame, *keep: str, targets: Mapping[str, str] = TARGETS
) -> DataFrame:
    """Unpivot to one row per observation and `target` with a non-null `value`, without resampling."""
    target_structs = [
        struct(lit(target).alias("target"), col(name).alias("value"))
        for target, name in targets.items()
    ]
    return observations.select(*keep, "station", inline(array(*target_structs))).filter(
        "value IS NOT NULL"
    )
