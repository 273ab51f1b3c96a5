"""The daily means table, updated incrementally from uploads and streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, month, year

from plumecast.calendars import step_label_column
from plumecast.operators.panel import unpivot_period_means, aggregate_period_means
from plumecast.settings import TARGETS
from plumecast.sources.uploads import select_valid_lines, parse_uploads
from plumecast.storage import Folder, UpsertTable, new_version

_MAX_LEDGERS = 16


def daily_means_table(folder: Folder) -> UpsertTable:
    """Return the table of sums and counts by series and day.

    Both are additive, so a late-arriving reading only updates its own monthly partition.
    """
    return UpsertTable(
        folder,
        "station string, target string, day date, total double, n bigint",
        keys=("station", "target", "day"),
        merges={"total": F.sum("total"), "n": F.sum("n")},
        partition=year("day") * 100 + month("day"),
    )


def aggregate_daily_sums(observations: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Aggregate observations into daily sums and counts, using at least `min_partitions` partitions."""
    daily_means = unpivot_period_means(
        aggregate_period_means(observations, min_parts=min_partitions), list(TARGETS)
    ).filter("n > 0")
    return daily_means.select(
        "station", "target", step_label_column(), expr("value * n AS total"), "n"
    )


def read_daily_means(folder: Folder) -> DataFrame:
    """Read the mean `value` and count `n` for every series and day with a measurement."""
    return (
        daily_means_table(folder)
        .read()
        .selectExpr("station", "target", "day", "total / n AS value", "n")
    )


def bootstrap_daily_means(observations: DataFrame, folder: Folder) -> None:
    """Initialize the table from the observations, unless it is already initialized."""
    table = daily_means_table(folder)
    if table.progress() is None:
        table.add(aggregate_daily_sums(observations), {"ledgers": []})


def merge_uploads(uploads: DataFrame, folder: Folder) -> None:
    """Merge the valid lines of unprocessed uploads into the table.

    Each batch's upload IDs are written to a ledger that is committed atomically with its sums. The merge is
    therefore idempotent: batches may be replayed, overlap, or be split differently after a restart. Once there
    are `_MAX_LEDGERS` ledgers, their IDs are compacted into the next one.
    """
    table = daily_means_table(folder)
    progress = {"ledgers": []} | (table.progress() or {})
    ledger_paths = [
        f"{folder.path}/ledgers/versions/{name}/ids" for name in progress["ledgers"]
    ]
    processed_ids = folder.spark.read.schema("upload_id bigint").parquet(*ledger_paths)
    new_uploads = uploads.join(processed_ids, "upload_id", "left_anti")
    if new_uploads.isEmpty():
        return
    retained_ledgers = progress["ledgers"]
    upload_ids = new_uploads.select("upload_id")
    if len(retained_ledgers) >= _MAX_LEDGERS:
        retained_ledgers = []
        upload_ids = upload_ids.union(processed_ids)
    with new_version(folder / "ledgers") as ledger:
        ledger.write_table("ids", upload_ids)
    table.add(
        aggregate_daily_sums(select_valid_lines(parse_uploads(new_uploads))),
        progress | {"ledgers": [*retained_ledgers, ledger.name]},
    )
