"""Gap-filling jobs for daily series. Each returns the original and filled values over the full calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from plumecast.calendars import Calendar, step_label_column
from plumecast.execution import materialize, shuffle_join
from plumecast.operators.imputation import impute_nearest
from plumecast.operators.interpolation import MAX_GLOBAL_KNOTS, interpolate, with_values
from plumecast.operators.series import SERIES_KEYS, align_to_calendar, unpack_series
from plumecast.plans.inputs import load_daily_series_and_calendar


def _to_calendar_rows(
    series: DataFrame,
    calendar: Calendar,
    *filled_columns: str,
    flags: tuple[str, ...] = ()
) -> DataFrame:
    long_df = unpack_series(
        align_to_calendar(with_values(series), calendar, "value", *filled_columns),
        "value",
        *filled_columns,
        keep=[*SERIES_KEYS, *flags]
    )
    return long_df.select(
        *SERIES_KEYS, step_label_column(), "value", *filled_columns, *flags
    )


def _fill_gaps(
    spark: SparkSession, data_dir: str, order: int = 3, **methods_by_column: str
) -> DataFrame:
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    for column, method in methods_by_column.items():
        series = interpolate(series, method, order, into=column)
    return _to_calendar_rows(series, calendar, *methods_by_column)


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps by linear interpolation."""
    return _fill_gaps(spark, data_dir, filled="linear")


def interpolate_previous_and_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps by forward fill and by nearest-neighbour interpolation, using the earlier value on ties."""
    return _fill_gaps(spark, data_dir, filled_previous="pad", filled_nearest="nearest")


def interpolate_cubic_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps with a natural cubic spline through all observed values of a series."""
    return _fill_gaps(spark, data_dir, filled="cubicspline")


def interpolate_smoothing_spline(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Fill interior gaps with a smoothing spline of order 1 to 5, which avoids fitting noise."""
    return _fill_gaps(spark, data_dir, order, filled="spline")


def interpolate_local_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps with quadratic and cubic polynomials through the three and four nearest values."""
    return _fill_gaps(
        spark, data_dir, filled_quadratic="quadratic", filled_cubic="polynomial"
    )


def interpolate_monotone_cubic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps by monotone cubic (PCHIP) interpolation, which never overshoots the adjacent values."""
    return _fill_gaps(spark, data_dir, filled="pchip")


def interpolate_akima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps by Akima interpolation, a local cubic method that is robust to isolated outliers."""
    return _fill_gaps(spark, data_dir, filled="akima")


def interpolate_global_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill sparse series with one global polynomial; flag those with over `MAX_GLOBAL_KNOTS` knots as `refused`."""
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    filled_df = interpolate(series, "barycentric").withColumn(
        "refused", size("knots") > MAX_GLOBAL_KNOTS
    )
    return _to_calendar_rows(filled_df, calendar, "filled", flags=("refused",))


def knn_impute_days(
    spark: SparkSession, data_dir: str, neighbours: int = 2
) -> DataFrame:
    """Impute all missing values, even outside a series' range, from the most similar days network-wide (KNN)."""
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    aligned_df = materialize(
        align_to_calendar(with_values(series), calendar, "value").select(
            *SERIES_KEYS, "first_step", "value"
        )
    )
    imputed_df = impute_nearest(
        aligned_df, "value", calendar.length, neighbours
    ).withColumnRenamed("value", "imputed")
    long_df = unpack_series(
        shuffle_join(imputed_df, aligned_df, SERIES_KEYS), "value", "imputed"
    )
    return long_df.select(*SERIES_KEYS, step_label_column(), "value", "imputed")
