"""Write streaming micro-batches to a table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumecast.storage import AppendTable, UpsertTable


def start_table_stream(
    table: AppendTable | UpsertTable,
    stream: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies `transform_batch` to each micro-batch and writes the result to the table.

    Spark may replay its last batch after a restart. The table commits each batch ID together with its rows,
    so a replayed batch is detected and sent to the noop sink instead, which restores the streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = table.progress() or {}
        if batch_id > progress.get("batch", -1):
            table.add(transform_batch(batch_df), progress | {"batch": batch_id})
        else:
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", (table.folder / "stream").path).start()
