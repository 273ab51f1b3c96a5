"""Parse raw replies from a hosted forecasting model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    get,
    get_json_object,
    greatest,
    lit,
    map_entries,
    size,
    struct,
    transform,
    when,
)

from plumecast.functions.arrays import is_number_array
from plumecast.functions.documents import parse_json_object
from plumecast.functions.numbers import stable_round
from plumecast.functions.text import parse_decimal


def parse_replies(replies: DataFrame, with_samples: bool = False) -> DataFrame:
    """Return reply_id, request_id and the first prediction in each reply body, in scaled units.

    `quantiles` is an array of (level, values) structs in reply order, and is null unless the reply has an
    object of numeric arrays. Levels are rounded because replies serialize 0.1 as 0.09999999999999998.
    `samples` is null unless it contains one or more numeric arrays of equal length.
    """
    prediction_schema = "quantiles map<string, array<double>>" + (
        ", samples array<array<double>>" if with_samples else ""
    )
    documents = replies.withColumn(
        "document",
        parse_json_object(
            col("body"), f"predictions array<struct<{prediction_schema}>>"
        ),
    )
    # A later non-object element makes the whole typed array null, so fall back to parsing only the first.
    fallback = parse_json_object(
        get_json_object("body", "$.predictions[0]"), prediction_schema
    )
    prediction = coalesce(
        get("document.predictions", 0), when(col("document").isNotNull(), fallback)
    )
    parsed = documents.select("reply_id", "request_id", prediction.alias("prediction"))

    entries = map_entries("prediction.quantiles")
    all_numeric = forall(
        entries, lambda entry: is_number_array(entry["value"], size(entry["value"]))
    )
    quantiles = transform(
        entries,
        lambda entry: struct(
            stable_round(parse_decimal(entry["key"]), 4).alias("level"),
            entry["value"].alias("values"),
        ),
    )
    columns = [when(all_numeric, quantiles).alias("quantiles")]
    if with_samples:
        samples = col("prediction.samples")
        is_rectangular = is_number_array(
            samples, greatest(size(samples), lit(1)), size(get(samples, 0))
        )
        columns.append(when(is_rectangular, samples).alias("samples"))
    return parsed.select("reply_id", "request_id", *columns)
