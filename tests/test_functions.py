import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat_ws, lit, struct, transform

from plumecast.calendars import Folds, step_to_label, time_to_step
from plumecast.functions.arrays import densify, sorted_percentile
from plumecast.functions.documents import parse_json_object_lenient
from plumecast.functions.numbers import stable_sum
from plumecast.functions.text import (
    split_csv_line,
    csv_quote,
    csv_unquote,
    parse_day_first_date,
    parse_day_first_timestamp,
)


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"input {data_type}")
    return [row[0] for row in df.select(column_fn(col("input"))).collect()]


def test_parses_day_first_timestamps(spark):
    expected = {
        "13/02/2020": datetime.datetime(2020, 2, 13),
        "29/2/2020 7:05": datetime.datetime(2020, 2, 29, 7, 5),
        "01/12/2017 23:59:59": datetime.datetime(2017, 12, 1, 23, 59, 59),
    } | dict.fromkeys(
        ["29/2/2019", "2/13/2020", "1/1/2020 24:00", "1/1/2020 7", "1/1/20", "", None]
    )
    assert evaluate(
        spark,
        lambda text: parse_day_first_timestamp(text, parse_day_first_date(text)),
        expected,
    ) == list(expected.values())


def test_csv_quoting_round_trips(spark):
    texts = ["plain", "", " a, b ", 'say "hi"', '"', '",']

    def round_trip(text):
        return transform(
            split_csv_line(concat_ws(",", lit("1"), csv_quote(text), csv_quote(text))),
            csv_unquote,
        )

    assert evaluate(spark, round_trip, texts) == [["1", text, text] for text in texts]


def test_json_parser_returns_null_for_type_mismatches_and_malformed_documents(spark):
    expected = {
        '{"a": [1, 2.5e0]}': [1, 2.5],
        '{"a": [1, "2", true, [3], null]}': [1, None, None, None, None],
    }
    # Synthetic inputs that are intentionally malformed.
    expected |= dict.fromkeys(
        ['{"a": [1]', '{"a": [1]} {}', '[{"a": [1]}]', "{'a': [1]}", "null", ""]
    )
    expected |= dict.fromkeys(
        [
            '{"a":[1]},"b":[0]',
            '{"a":[1]},{}',
            '{"a":[1]}],"b":[0',
            '{}],"frame":[{},{"a":[1]}',
        ]
    )
    expected['{"a": [1], "seal": [2], "frame": 3}'] = [1]
    actual = evaluate(
        spark,
        lambda text: parse_json_object_lenient(text, "a array<double>")["a"],
        expected,
    )
    assert actual == list(expected.values())


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
@pytest.mark.parametrize(
    "frequency, period", [("H", "h"), ("D", "D"), ("W", "W"), ("M", "M")]
)
def test_time_steps_and_labels_match_pandas_periods(spark, frequency, period, zone):
    texts = [
        "1969-12-28 23:59",
        "2019-03-31 02:30",
        "2020-01-05 23:59",
        "2020-01-06 00:00",
        "2020-12-31 10:00",
    ]
    periods = pd.to_datetime(texts).to_period(period)
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)

    def to_step_and_label(text):
        step = time_to_step(text.cast("timestamp_ntz"), frequency)
        return struct(step, step_to_label(step, frequency).cast("string"))

    steps, labels = zip(*evaluate(session, to_step_and_label, texts))
    assert np.diff(steps).tolist() == np.diff(periods.asi8).tolist()
    assert list(labels) == list(
        map(str, periods.start_time if frequency == "H" else periods.end_time.date)
    )


def test_folds_hold_out_last_horizon():
    folds = Folds(horizon=15, count=3)
    assert [folds.fold_end(99, fold) for fold in range(4)] == [39, 54, 69, 84]


def test_stable_sum_does_not_depend_on_order_or_partitioning(spark):
    values = np.random.default_rng(0).lognormal(size=3000).round(3)
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    layouts = [df, df.repartition(7), df.orderBy("x").coalesce(1)]
    assert {layout.agg(stable_sum(col("x"))).first()[0] for layout in layouts} == {
        math.fsum(values)
    }


def test_densify_fills_gaps_with_null_and_drops_out_of_range_steps(spark):
    inputs = [
        [],
        [(0, 9.0), (2, 1.0), (3, None), (4, 2.0), (9, 9.0)],
        [(step, 1.0) for step in range(1, 6)],
    ]
    data_type = "array<struct<step: int, value: double>>"
    actual = evaluate(
        spark, lambda entries: densify(entries, lit(1), lit(5)), inputs, data_type
    )
    assert actual == [[None] * 5, [None, 1.0, None, 2.0, None], [1.0] * 5]


def test_sorted_percentile_interpolates(spark):
    inputs = [[], [4.0], [1.0, 2.0, 3.0, 7.0]]
    assert evaluate(
        spark, lambda values: sorted_percentile(values, 0.75), inputs, "array<double>"
    ) == [None, 4.0, 4.0]
