"""Read and clean the measurement feed.

*Observations* are its valid rows: a `station`, a timezone-naive timestamp `ts` and its `day`, and measurement
columns in which anything other than a finite number is null. Jobs that use only the day avoid the cost of
parsing the time.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from plumecast.execution import evaluate_once, spread
from plumecast.functions.numbers import finite
from plumecast.functions.text import (
    parse_day_first_date,
    parse_day_first_timestamp,
    parse_decimal,
)
from plumecast.settings import TARGETS, SourceSettings
from plumecast.sources.tables import read_table


def to_observations(
    readings: DataFrame, columns: Iterable[str] = TARGETS.values()
) -> DataFrame:
    """Convert readings to observations, keeping those with a station and a valid day-first `date_text`."""
    date_text = col("date_text")
    dated_readings = evaluate_once(
        readings.filter("station IS NOT NULL"), "day", parse_day_first_date(date_text)
    )
    return _clean_readings(
        dated_readings.withColumn(
            "ts", parse_day_first_timestamp(date_text, col("day"))
        ),
        columns,
    )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations from the `readings` table in `data_dir`."""
    return to_observations(
        _repartition_readings(read_table(spark, data_dir, "readings"))
    )


def read_source(
    spark: SparkSession, source: SourceSettings, targets: Mapping[str, str]
) -> tuple[DataFrame, dict[str, str]]:
    """Read a Parquet or CSV source and return its observations with a target-to-column mapping.

    Times may be day-first strings, dates or timestamps. CSV files must share the same header; for files
    with differing columns, see `plumecast.sources.uploads`.
    """
    if source.format == "csv":
        raw = spark.read.csv(source.path, header=True, escape='"', enforceSchema=False)
    else:
        raw = spark.read.parquet(source.path)
    dtypes = dict(raw.dtypes)
    if missing := [
        name
        for name in (source.time_column, source.station_column, *targets.values())
        if name not in dtypes
    ]:
        raise ValueError(f"{source.path} has no column {', '.join(missing)}")

    def quote_column(name: str) -> Column:
        return col("`{}`".format(name.replace("`", "``")))

    def to_double(name: str) -> Column:
        return (
            parse_decimal(trim(quote_column(name)))
            if dtypes[name] == "string"
            else quote_column(name).cast("double")
        )

    target_cols = {target: f"measure_{index}" for index, target in enumerate(targets)}
    readings = raw.select(
        quote_column(source.station_column).cast("string").alias("station"),
        quote_column(source.time_column).alias("date_text"),
        *(
            to_double(targets[target]).alias(name)
            for target, name in target_cols.items()
        ),
    )
    if dtypes[source.time_column] == "string":
        return (
            to_observations(_repartition_readings(readings), target_cols.values()),
            target_cols,
        )
    time_cols = {
        "ts": col("date_text").cast("timestamp_ntz"),
        "day": col("date_text").cast("date"),
    }
    return (
        _clean_readings(readings.withColumns(time_cols), target_cols.values()),
        target_cols,
    )


def _clean_readings(readings: DataFrame, columns: Iterable[str]) -> DataFrame:
    valid_readings = readings.filter("station IS NOT NULL AND day IS NOT NULL")
    return valid_readings.withColumns({name: finite(col(name)) for name in columns})


def _repartition_readings(readings: DataFrame) -> DataFrame:
    # Parsing a reading costs little more than shuffling it, so repartition only if most cores would be idle.
    return spread(readings, splits_per_core=0.5)
