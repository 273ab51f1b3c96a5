"""Daily means of a stream of readings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumecast.settings import TARGETS
from plumecast.sinks.daily_means import daily_means_table, aggregate_daily_sums
from plumecast.sources.readings import to_observations
from plumecast.storage import Folder
from plumecast.streaming.batches import start_table_stream

_READINGS_PER_TASK = 400_000


def start_daily_means(
    readings: DataFrame, output: Folder, interval: str | None = None
) -> StreamingQuery:
    """Aggregate readings by event date, however late they arrive. Read the result with `read_daily_means`.

    Running sums are stored in the table rather than in streaming state, so no watermark is needed to
    bound the state and late readings are never dropped.
    """
    projected = readings.select("station", "date_text", *TARGETS.values())
    return start_table_stream(
        daily_means_table(output), projected, _aggregate_batch, interval
    )


def _aggregate_batch(readings: DataFrame) -> DataFrame:
    # Size tasks by row count: a micro-batch does not expose its file sizes, and a backlog can be arbitrarily large.
    return aggregate_daily_sums(
        to_observations(readings), math.ceil(readings.count() / _READINGS_PER_TASK)
    )
