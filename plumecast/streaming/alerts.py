"""Alerts for uploaded measurements in the extreme tails of their series' historical distribution."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumecast.execution import materialize, spread
from plumecast.operators.panel import unpivot_observations
from plumecast.operators.ranking import HistoryRanks, detect_tail_alerts
from plumecast.sources.uploads import select_valid_lines, parse_uploads
from plumecast.storage import AppendTable, Folder
from plumecast.streaming.batches import start_table_stream

_SCHEMA = (
    "upload_id bigint, line_no int, target string, station string, ts timestamp_ntz, "
    "value double, left_share double, right_share double, alert boolean"
)


def start_tail_alerts(
    uploads: DataFrame,
    history: DataFrame,
    output: Folder,
    contamination: float = 0.05,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each measurement in incoming CSV files against the observations in `history`.

    The history is ranked once at stream startup; each micro-batch only looks up its values in those ranks.
    """
    ranks = HistoryRanks.of(unpivot_observations(history))

    def score_batch(batch_df: DataFrame) -> DataFrame:
        valid_lines = select_valid_lines(parse_uploads(spread(batch_df)))
        measurements = materialize(
            unpivot_observations(valid_lines, "upload_id", "line_no", "ts")
        )
        return detect_tail_alerts(
            measurements, ranks, ["upload_id", "line_no"], contamination
        )

    return start_table_stream(
        AppendTable(output, _SCHEMA), uploads, score_batch, interval
    )


def read_tail_alerts(output: Folder) -> DataFrame:
    """Read all measurements scored so far, with their empirical tail probabilities and `alert` flag."""
    return AppendTable(output, _SCHEMA).read()
