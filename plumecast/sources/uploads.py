"""Parse uploaded CSV files, each with its own header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from plumecast.execution import evaluate_once
from plumecast.functions.arrays import tail
from plumecast.functions.numbers import finite
from plumecast.functions.text import (
    split_csv_line,
    csv_unquote,
    parse_day_first_date,
    parse_day_first_timestamp,
    parse_decimal,
    has_unclosed_quote,
)
from plumecast.settings import TARGETS

_BYTE_ORDER_MARK = r"^\x{FEFF}"


def parse_uploads(
    uploads: DataFrame, targets: Mapping[str, str] = TARGETS
) -> DataFrame:
    """Parse each non-empty data line into upload_id, line_no, station, day, ts and the measurements.

    Columns are matched by exact name against each file's header. An invalid line has a rejection `reason`
    and keeps its raw text in `line`; both are null for valid lines.
    """
    column_mapping = {"Date": "date_text", "Station": "station", **targets}
    files = evaluate_once(
        uploads,
        "lines",
        split(regexp_replace("content", _BYTE_ORDER_MARK, ""), r"\r?\n"),
    )
    files = evaluate_once(
        files, "header", transform(split_csv_line(get("lines", 0)), csv_unquote)
    )
    column_indices = [
        (array_position("header", header_name) - 1).cast("int").alias(name)
        for header_name, name in column_mapping.items()
    ]
    lines = (
        files.select(
            "upload_id",
            "lines",
            size("header").alias("width"),
            struct(*column_indices).alias("places"),
        )
        .select(
            "upload_id",
            "width",
            "places",
            posexplode(tail(col("lines"), 1)).alias("offset", "line"),
        )
        .filter("line != ''")
        .withColumn("fields", split_csv_line(col("line")))
        .withColumns(
            {
                name: csv_unquote(get("fields", col("places")[name]))
                for name in column_mapping.values()
            }
        )
    )
    rejection_reason = (
        when(has_unclosed_quote(col("line")), "open_quote")
        .when(size("fields") != col("width"), "field_count")
        .when(coalesce("station", lit("")) == "", "no_station")
        .when(col("day").isNull(), "bad_date")
    )
    validated = evaluate_once(
        evaluate_once(lines, "day", parse_day_first_date(col("date_text"))),
        "reason",
        rejection_reason,
    )
    return validated.withColumns(
        {name: parse_decimal(trim(name)) for name in targets.values()}
    ).select(
        "upload_id",
        (col("offset") + 2).alias("line_no"),
        "station",
        "day",
        parse_day_first_timestamp(col("date_text"), col("day")).alias("ts"),
        *(finite(col(name)).alias(name) for name in targets.values()),
        "reason",
        when(col("reason").isNotNull(), col("line")).alias("line"),
    )


def select_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation, as observations."""
    return lines.filter("reason IS NULL").drop("reason", "line")


def select_invalid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("reason IS NOT NULL").select(
        "upload_id", "line_no", "reason", "line"
    )
