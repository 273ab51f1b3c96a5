"""Validate forecast requests and process the hosted forecaster's replies.

Requests are heavily skewed towards a few series, and a request can have any number of replies, so all
joins salt their hot keys.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zip_with,
)

from plumecast.calendars import Calendar, Folds
from plumecast.execution import evaluate_once, materialize, skew_join
from plumecast.functions.arrays import array_sum, indices, let, sorted_percentile
from plumecast.functions.numbers import stable_round
from plumecast.operators.interpolation import with_values
from plumecast.operators.metrics import (
    BOUNDS,
    interval_levels,
    is_within_interval,
    mean_wql,
    rmse,
)
from plumecast.operators.scaling import unscale, with_robust_scaler
from plumecast.operators.series import (
    SERIES_KEYS,
    align_to_calendar,
    filter_by_min_span,
    unpack_series,
)


def _is_false_or_null(condition: Column) -> Column:
    """Negate a condition, treating null as false."""
    return ~condition.eqNullSafe(True)


def _has_invalid_confidence() -> Column:
    return _is_false_or_null(expr("confidence > 50 AND confidence < 100"))


def _join_series(requests: DataFrame, series: DataFrame, how: str) -> DataFrame:
    return skew_join(requests, series, SERIES_KEYS, salt_by=["request_id"], how=how)


def validate_requests(
    requests: DataFrame,
    series: DataFrame,
    calendar: Calendar,
    folds: Folds,
    context_length: int,
) -> DataFrame:
    """Add a validation `status` and, for valid requests, the quantile levels and number of selected values."""
    start = unix_date("context_start")
    origin = unix_date("forecast_day")
    last_start = folds.last_context_start(calendar.last, context_length)
    status = (
        when(col("steps").isNull(), "unknown_series")
        .when(_has_invalid_confidence(), "bad_confidence")
        .when(
            _is_false_or_null(
                origin.between(
                    folds.first_forecast_origin(calendar.last), calendar.last
                )
            ),
            "bad_forecast_day",
        )
        .when(
            _is_false_or_null(start.between(calendar.first, last_start)),
            "bad_context_start",
        )
        .otherwise("ok")
    )
    observed_steps = filter_by_min_span(series).select(
        *SERIES_KEYS, col("knots.step").alias("steps")
    )
    low, _, high = interval_levels(col("confidence"))
    num_selected = size(
        F.filter("steps", lambda step: step.between(start, origin))
    ).cast("bigint")
    detail_cols = {"low_level": low, "high_level": high, "n_values": num_selected}
    validated = _join_series(requests, observed_steps, "left").withColumn(
        "status", status
    )
    is_valid = col("status") == "ok"
    return validated.withColumns(
        {name: when(is_valid, value) for name, value in detail_cols.items()}
    ).drop("steps")


def mark_context(
    requests: DataFrame, series: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return one row per request and step, with `selected` marking the steps in the request's context window.

    `value_selected` equals the series' `value` inside the window and is null outside it.
    """
    values = align_to_calendar(with_values(series), calendar, "value").select(
        *SERIES_KEYS, "first_step", "value"
    )
    joined = _join_series(requests, values, "inner")
    cells = unpack_series(
        joined, "value", keep=["request_id", "context_start", "forecast_day"]
    )
    in_context = (
        col("step")
        .between(unix_date("context_start"), unix_date("forecast_day"))
        .eqNullSafe(True)
    )
    flagged = cells.select("request_id", "step", "value", in_context.alias("selected"))
    return flagged.withColumn("value_selected", when(col("selected"), col("value")))


def resolve_requests(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Enrich requests with the `origin` (last history step), `center` and `scale` needed to decode their replies."""
    scalers = with_robust_scaler(filter_by_min_span(series)).select(
        *SERIES_KEYS, "center", "scale"
    )
    request_params = requests.select(
        "request_id",
        *SERIES_KEYS,
        unix_date("forecast_day").alias("origin"),
        "confidence",
    )
    return _join_series(request_params, scalers, "left").withColumn(
        "is_requested", lit(True)
    )


def match_replies(replies: DataFrame, resolved_requests: DataFrame) -> DataFrame:
    """Deduplicate parsed replies by ID, join them to their requests and add a rejection `reason` to invalid ones."""
    reason = (
        when(col("quantiles").isNull(), "no_quantiles")
        .when(col("is_requested").isNull(), "unknown_request")
        .when(col("origin").isNull(), "no_forecast_day")
        .when(_has_invalid_confidence(), "bad_confidence")
        .when(col("center").isNull(), "unknown_series")
    )
    reply_counts = replies.groupBy("request_id").count()
    deduplicated = replies.dropDuplicates(["reply_id"])
    joined = skew_join(
        deduplicated,
        resolved_requests,
        ["request_id"],
        salt_by=["reply_id"],
        how="left",
        key_counts=reply_counts,
    )
    return joined.withColumn("reason", reason)


def _max_horizon() -> Column:
    return array_max(transform("quantiles", lambda quantile: size(quantile["values"])))


def get_latest_replies(matched_replies: DataFrame) -> DataFrame:
    """Return the valid, non-empty reply with the highest `reply_id` for each series."""
    latest = max_by(
        struct(*matched_replies.drop(*SERIES_KEYS).columns), "reply_id"
    ).alias("reply")
    valid_replies = matched_replies.filter(
        col("reason").isNull() & (_max_horizon() > 0)
    )
    return (
        valid_replies.groupBy(*SERIES_KEYS).agg(latest).select(*SERIES_KEYS, "reply.*")
    )


def explode_forecasts(
    matched_replies: DataFrame, **extra_cols: Callable[[Column], Column]
) -> DataFrame:
    """Explode valid replies into one row per `horizon`, with its `step` and unscaled low, median and high.

    `extra_cols` maps additional column names to functions of the step, which may also reference the
    reply's columns.
    """

    def get_quantile_values(level: Column) -> Column:
        return get(
            F.filter(
                "quantiles",
                lambda quantile: quantile["level"] == stable_round(level, 4),
            ),
            0,
        )["values"]

    quantile_cols = dict(
        zip(BOUNDS, map(get_quantile_values, interval_levels(col("confidence"))))
    )
    step = col("origin") + col("index") + 1
    return (
        matched_replies.filter("reason IS NULL")
        .withColumns(quantile_cols | {"longest": _max_horizon()})
        .withColumn("index", explode(indices(col("longest"))))
        .select(
            "reply_id",
            (col("index") + 1).alias("horizon"),
            "request_id",
            *SERIES_KEYS,
            "confidence",
            step.alias("step"),
            *(unscale(get(name, "index")).alias(name) for name in BOUNDS),
            *(build_col(step).alias(name) for name, build_col in extra_cols.items()),
        )
    )


def extract_actuals(series: DataFrame) -> DataFrame:
    """Explode `knots` into rows of `station`, `target`, `step` and `actual`."""
    return series.select(*SERIES_KEYS, inline("knots").alias("step", "actual"))


def with_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left join forecasts to the output of `extract_actuals` and flag whether `actual` is `inside` the interval."""
    joined = skew_join(
        materialize(forecasts),
        actuals,
        [*SERIES_KEYS, "step"],
        salt_by=["reply_id"],
        how="left",
    )
    return joined.withColumn("inside", is_within_interval())


def filter_scorable(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts that have all three quantiles and an actual value."""
    return forecasts.dropna(subset=["actual", *BOUNDS])


def compute_error_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute the count, RMSE, quantile loss and interval coverage of each series' scorable forecasts."""
    return (
        filter_scorable(forecasts)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n"),
            rmse().alias("rmse"),
            mean_wql(interval_levels(col("confidence"))).alias("mean_wql"),
            avg(col("inside").cast("double")).alias("coverage"),
        )
    )


def compute_subrange_quantiles(matched_replies: DataFrame) -> DataFrame:
    """Compute quantiles of the mean over every contiguous horizon range, using each reply's sample paths.

    Prefix sums along each path reduce a range sum to a single subtraction.
    """
    valid_replies = matched_replies.filter(
        "reason IS NULL AND size(get(samples, 0)) > 0"
    )
    num_horizons = size(col("samples")[0])
    levels = interval_levels(col("confidence"))

    def compute_prefix_sums(end: Column) -> Column:
        return transform("samples", lambda path: array_sum(F.slice(path, 1, end)))

    def summarize_range(first: Column, last: Column) -> Column:
        def compute_quantiles(sorted_sums: Column) -> Column:
            bounds = (
                unscale(sorted_percentile(sorted_sums, level) / (last - first + 1))
                for level in levels
            )
            return struct(
                first.alias("first"), last.alias("last"), size(sorted_sums), *bounds
            )

        range_sums = zip_with(
            col("totals")[last],
            col("totals")[first - 1],
            lambda upper, lower: upper - lower,
        )
        return let(sort_array(range_sums), compute_quantiles)

    range_summaries = transform(
        sequence(lit(1), num_horizons),
        lambda first: transform(
            sequence(first, num_horizons), lambda last: summarize_range(first, last)
        ),
    )
    return evaluate_once(
        valid_replies,
        "totals",
        transform(sequence(lit(0), num_horizons), compute_prefix_sums),
    ).select(
        "reply_id",
        inline(flatten(range_summaries)).alias(
            "from_horizon", "to_horizon", "n_paths", *BOUNDS
        ),
    )
