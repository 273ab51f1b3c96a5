"""Running error and interval coverage of forecast replies, by target and horizon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from plumecast.execution import materialize
from plumecast.operators.requests import (
    explode_forecasts,
    match_replies,
    extract_actuals,
    resolve_requests,
    filter_scorable,
    with_actuals,
)
from plumecast.sources.replies import parse_replies
from plumecast.storage import Folder, UpsertTable
from plumecast.streaming.batches import start_table_stream


def _table(output: Folder) -> UpsertTable:
    return UpsertTable(
        output,
        "target string, horizon int, n bigint, n_inside bigint, squared_error double, width double",
        keys=("target", "horizon"),
        merges={
            name: F.sum(name) for name in ("n", "n_inside", "squared_error", "width")
        },
        partition=lit(0),
    )


def start_forecast_errors(
    replies: DataFrame,
    requests: DataFrame,
    series: DataFrame,
    output: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate incoming replies by reply_id and score them against the daily `series`.

    Requests are resolved once at stream startup. The streaming state holds only the reply IDs.
    """
    series = materialize(series)
    resolved_requests = materialize(resolve_requests(requests, series))
    actuals = extract_actuals(series)

    def aggregate_errors(batch_df: DataFrame) -> DataFrame:
        forecasts = filter_scorable(
            with_actuals(
                explode_forecasts(
                    match_replies(materialize(batch_df), resolved_requests)
                ),
                actuals,
            )
        )
        return forecasts.groupBy("target", "horizon").agg(
            expr("count(*) AS n"),
            expr("count_if(inside) AS n_inside"),
            expr("sum((median - actual) * (median - actual)) AS squared_error"),
            expr("sum(high - low) AS width"),
        )

    return start_table_stream(
        _table(output),
        parse_replies(replies).dropDuplicates(["reply_id"]),
        aggregate_errors,
        interval,
    )


def read_forecast_errors(output: Folder) -> DataFrame:
    """Return the running count, RMSE, mean interval width and coverage per target and horizon."""
    metrics = (
        "sqrt(squared_error / n) AS rmse",
        "width / n AS mean_width",
        "n_inside / n AS coverage",
    )
    return _table(output).read().selectExpr("target", "horizon", "n", *metrics)
