"""Small edge-case tables for tests. All data is synthetic, including the malformed text."""

import datetime
import json
import math

import numpy as np

from tests.building import network, to_readings

NAN, INF = math.nan, math.inf
SPECIAL_CHARS_STATION = ' Süd,"x"\n_1 '


def build_tables() -> dict[str, list[tuple]]:
    builders = [
        readings,
        csv_uploads,
        feature_files,
        channel_lines,
        attribution_bundles,
        forecast_requests,
    ]
    builders += [forecast_replies, training_jobs, saved_models, tensor_dumps]
    return {builder.__name__: builder() for builder in builders}


def _parse_date(text: str | None) -> datetime.date | None:
    return text and datetime.date.fromisoformat(text)


def _may_datetime(day: int) -> datetime.datetime:
    return datetime.datetime(2019, 5, day)


def readings() -> list[tuple]:
    invalid_timestamps = [
        None,
        "",
        "29/2/2019",
        "31/4/2019",
        "1/13/2019",
        "1/6/19",
        "1/6/2019 24:00",
        "1/6/2019 1:5",
    ]
    invalid_timestamps += [
        " 1/6/2019",
        "1/6/2019 ",
        "1/6/2019\n",
        "2019-06-01",
        "1/6/2019 10:00:60",
        "1/6/0000",
    ]
    rows = [(text, "never usable", 1.0, 1.0, 1.0, 1.0) for text in invalid_timestamps]
    rows += [
        ("1/6/2019", None, 1.0, 1.0, 1.0, 1.0),
        ("1/6/2019", "A", NAN, INF, -INF, None, 0.5),
        ("01/06/2019 0:00:00", "A", 0.0, -0.0, -1.0, 2.0, NAN),
        ("1/6/2019 00:00", "A", 5.0, 0.0, -1.0, 4.0),
        ("2/6/2019 23:59:59", "A", 1.0, 0.0, 3.0, 1e6),
        ("3/6/2019", "A", 1.0, 0.0, 3.0, 2.0),
        ("31/3/2019 2:30", "no values", NAN, None, None, None),
        ("30/6/2019 7:05", SPECIAL_CHARS_STATION, 1e-7, 0.1, 0.2, 123456789.125),
        ("1/7/2019", "", 1.0, 2.0, 3.0, 4.0),
    ]
    return to_readings(network()) + [(-i, *row) for i, row in enumerate(rows, start=1)]


def csv_uploads() -> list[tuple]:
    header = "Date,Station,NO2,O3,PM10,PM2.5"
    lines = [
        "1/6/2019 1:00,a,0.04, 12 ,1.2e+01,.5",
        "",
        header,
        "1/6/2019,a,NA,inf,<12,1e999",
        "1/6/2019,a,1d,0x10,+3.,",
        "1/6/2019,a,1,2,3",
        "1/6/2019,a,1,2,3,4,5",
        "1/6/2019,,1,2,3,4",
        '1/6/2019,"a,1,2,3,4',
        "30/2/2019,a,1,2,3,4",
    ]
    contents = [
        "\n".join([header, *lines, lines[0]]),
        "\N{BYTE ORDER MARK}"
        + header
        + "\r\n2/6/2021,new,1,2,3,4\r\n\r\n2/6/2019,A,1,-0,3,1e7\r\n",
        'Site,"Station",O3,Date,O3\n"mast, ""east"""," a ""b"", c","7",3/6/2019,8\nx,"",1,3/6/2019,1',
        "date,station,NO2\n1/6/2019,a,1",
        "\n" + header + "\n1/6/2019,a,1,2,3,4",
        "",
        None,
    ]
    return [
        (i, _may_datetime(1 + 4 * i), content, "feed.csv")
        for i, content in enumerate(contents)
    ]


def _make_sheet(
    names: list[str], days: int, seed: int, start_date: str = "2016-01-01"
) -> list[str]:
    values = np.random.default_rng(seed).normal(size=(days, len(names))).round(3)
    lines = [
        ",".join([str(_parse_date(start_date) + datetime.timedelta(n)), *map(str, row)])
        for n, row in enumerate(values)
    ]
    return [",".join(["", *names]), *lines]


def feature_files() -> list[tuple]:
    names = ["NO2_a_b", "PM2.5_", "alone", "NO2_a_b", "O3_x_dynamicFeat_dynamicFeat"]
    target, covariate, od_label, joint = (
        _make_sheet(names, 230, seed) for seed in range(4)
    )
    target[5:8] = [
        "2016-01-05,1,2",
        "2016-01-06,,nan, 1,1e999,1e-2",
        "2016-1-7,1,1,1,1,1",
        "2016-02-30,1,1,1,1,1",
    ]
    target += ["2016-01-06,9,9,9,9,9", ""]
    del covariate[180]
    valid_files = {
        kind: _make_sheet(["O3_a"], 90, 9)
        for kind in ("target", "covariate", "od_label", "joint_label")
    }
    runs = {
        1: {
            "target": target,
            "covariate": covariate,
            "od_label": od_label[:1] + od_label[:0:-1],
            "joint_label": joint,
        }
        | {
            "categories": [
                '{"primary_cat": [0, 1, "2", true, 3, 9], "secondary_cat": [4, null, [1], 2], "scale": [5]}'
            ]
        }
        | {
            "scaler": [
                '{"center": [1.5, "NaN", 2, {"a": 1}, 1e1], "scale": [2, 2, 0, 1, -1]}'
            ]
        },
        2: {
            "target": _make_sheet(["O3_a", "O3_b"], 75, 5),
            "od_label": ["x,O3_a", "2015-06-01,2", "2016-01-02,2"],
        }
        | {
            "covariate": None,
            "categories": ['{"primary_cat": [1, 1], "secon'],
            "scaler": ['{"center": [1, 1]} x'],
        },
        3: {"covariate": _make_sheet(["O3_a"], 80, 6), "scaler": ['[{"center": [1]}]']},
        4: {"target": [",O3_a"], "joint_label": ["", "2016-01-01"]},
        5: valid_files
        | {
            "categories": ['{"primary_cat": [1], "secondary_cat": [0]}'],
            "scaler": ['{"center": [3], "scale": [2]}'],
        },
    }
    return [
        (run, kind, lines and "\n".join(lines))
        for run, files in runs.items()
        for kind, lines in files.items()
    ]


def channel_lines() -> list[tuple]:
    valid = {
        "start": "2016-02-28 06:00:00",
        "target": [1, "NaN", None],
        "dynamic_feat": [[1, 2, 3]] * 3,
        "cat": [0, 1],
    }
    long_key_record = {"start": valid["start"], "target": [0.5, 1, 2]}
    long_key_record |= {"feat_dynamic_real": [[4, 5, 6]] * 3, "feat_static_cat": [2, 3]}
    overrides = [
        {"target": ["1.5", True, [2]], "cat": ["1", 7]},
        {"dynamic_feat": [[1, 2], [1, 2, 3, 4], [1, "NaN", 3], [1, 2, 3]]},
        {"dynamic_feat": [[1, None, "x"], None, 5], "cat": [1, 2, 3]},
        {"dynamic_feat": None, "feat_dynamic_real": [[7, 7, 7]], "cat": 4},
        {"target": [], "dynamic_feat": [[], [], []]},
        {"start": "2016-02-30 00:00:00"},
        {"start": "2016-02-28"},
        {"target": 3},
    ]
    lines = [
        None,
        "",
        json.dumps(valid)[:-1],
        json.dumps(valid) + " x",
        json.dumps([valid]),
        json.dumps(valid),
    ]
    lines += [
        json.dumps(long_key_record),
        *(json.dumps(valid | override) for override in overrides),
    ]
    lines.append('{"start":"2019-01-01 00:00:00","target":[1,2]},"cat":[0,1]')
    channels = [(1, "train"), (1, "test"), (2, "test")]
    return [
        (*channel, line_no, line)
        for channel in channels
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_bundle(names: list, days: int, seed: int = 0) -> dict:
    rng = np.random.default_rng(seed)
    n_features = len(names)
    feature_axes = {"base_values": 0, "values": 1, "data": 1, "interaction_values": 2}
    shapes = {
        name: [days] + [n_features] * n_axes for name, n_axes in feature_axes.items()
    }
    shap_arrays = {
        f"shap_{name}": rng.normal(size=shape).round(2).tolist()
        for name, shape in shapes.items()
    }
    return shap_arrays | {"shap_feature_names": names}


def attribution_bundles() -> list[tuple]:
    base_bundle = _make_bundle(["b", "É", "B"], 8)
    tied_values = {
        "shap_values": [[1, -1, 0]] * 8,
        "shap_interaction_values": [[[0] * 3] * 3] * 8,
    }
    overrides = [
        {},
        tied_values,
        {"shap_interaction_values": base_bundle["shap_interaction_values"][1:]},
        {"shap_interaction_values": [[["1"] * 3] * 3] * 8},
        {"shap_feature_names": ["a", "a", "b"]},
        {"shap_feature_names": ["a", 1, None]},
        {"shap_base_values": [1] * 7 + ["NaN"]},
        {"shap_data": [[1, 2, None]] * 8},
        {"shap_values": [[1, 2]] * 8},
    ]
    bodies = [json.dumps(base_bundle | override) for override in overrides] + [
        None,
        json.dumps(base_bundle)[:-1],
    ]
    bodies += [
        json.dumps(_make_bundle(*args))
        for args in [(["only"], 40), (list("edcba"), 3), (["a"], 0), ([], 2)]
    ]
    return [
        (i, SPECIAL_CHARS_STATION, "PM2.5", _parse_date("2016-11-27"), body)
        for i, body in enumerate(bodies)
    ]


def forecast_requests() -> list[tuple]:
    rows = [
        ("a", "PM10", "2019-03-31", "2019-11-17", 80),
        ("a", "PM10", "2019-08-18", "2019-12-31", 51),
        ("late", "O3", "2019-08-19", "2019-12-10", 99),
        ("A", "O3", "2019-03-30", "2019-05-30", 80),
        ("a", "NO2", None, "2019-12-30", 80),
        ("a", "NO2", "2019-05-01", None, 80),
        ("a", "NO2", "2019-05-01", "2019-11-16", 50),
        ("a", "NO2", "2019-05-01", "2019-12-01", None),
        ("a", "no2", "2019-05-01", "2019-12-01", 80),
        ("tiny", "NO2", "2019-05-01", "2019-12-01", 80),
        (None, None, None, None, 100),
    ]
    return [
        (i, station, target, _parse_date(start), _parse_date(end), confidence)
        for i, (station, target, start, end, confidence) in enumerate(rows)
    ]


def forecast_replies() -> list[tuple]:
    quantiles = {
        "0.9": [1, 2, 3],
        "0.09999999999999998": [-1, -2],
        "0.5": [0, 0.5, 1],
        "0.1": [9] * 4,
        "x": [1],
    }
    base_prediction = {
        "quantiles": quantiles,
        "samples": [[1, 2, 3], [1, 2, 3], [0, -4, 2.5], [3, 1, 0]],
    }
    overrides = [
        {"samples": [[1, 2], [1]]},
        {"samples": [[1, "2"]]},
        {"samples": [[7]]},
        {"samples": []},
    ]
    overrides += [
        {"quantiles": {"0.5": [1]}},
        {"quantiles": {}},
        {"quantiles": {"0.5": ["a"]}},
        {"quantiles": [1]},
    ]
    body = json.dumps({"predictions": [base_prediction, {"quantiles": {"0.5": [5]}}]})
    rows = [(request_id, body) for request_id in [*range(12), None, 0]]
    rows += [
        (0, json.dumps({"predictions": [base_prediction | override]}))
        for override in overrides
    ]
    rows += [
        (0, text)
        for text in (None, body[:-2], '{"error": "busy"}', '{"predictions": []}')
    ]
    rows.append((0, json.dumps({"predictions": [base_prediction, "busy"]})))
    replies = [(reply_id, *row) for reply_id, row in enumerate(rows)]
    return replies + replies[:2]


def training_jobs() -> list[tuple]:
    rmse = "test:RMSE"
    rows = [
        ("forecaster-train-a", 1, 2, "Completed", [(rmse, 0.5)]),
        (
            "forecaster-train-b",
            1,
            2,
            "Completed",
            [("train:final_loss", 3.0), (rmse, NAN), (rmse, 0.1)],
        ),
        ("forecaster-train-c", 1, 3, "Failed", [None, (rmse, 1.0)]),
        ("Forecaster-train-d", 2, 3, "Completed", [(rmse, 0.2)]),
        ("x-forecaster-train", 3, 1, "Completed", None),
        ("tuner-1", 1, 2, "Completed", [(rmse, 0.3)], "search", rmse),
        ("tuner-2", 1, 1, "Completed", [(rmse, 0.3), (rmse, 0.0)], "search", rmse),
        ("tuner-3", 1, 1, "Completed", [(rmse, 0.3)], "search", rmse),
        ("tuner-4", 1, 1, "Completed", [(rmse, -INF)], "search", rmse),
        ("tuner-5", 2, 1, "Completed", [(None, 0.1)], "search", None),
        ("tuner-6", 3, 1, "Stopped", [(rmse, 0.1)], "search", rmse),
    ]
    return [
        (name, site, _may_datetime(day), status, "out/ ", *rest)
        for name, site, day, status, *rest in rows
    ]


def saved_models() -> list[tuple]:
    rows = [
        ("forecaster-1", 1, 1, "s://ö.t/forecaster-train-b/m"),
        ("forecaster-2", 1, 1, "x/s://ö.t/forecaster-train-a/s://ö.t/tuner-1"),
        ("Forecaster-3", 1, 2, "s://ö.t/tuner-1/m"),
        ("forecaster-4", 2, 1, "s://ö.t/forecaster-train-c"),
        ("forecaster-5", 3, 1, None),
        ("forecaster-6", 4, 1, "s://öxt/tuner-1/m"),
        ("forecaster-7", 5, 1, "s://ö.t/"),
    ]
    return [
        (name, site, _may_datetime(day), "s://ö.t", model_uri)
        for name, site, day, model_uri in rows
    ]


def tensor_dumps() -> list[tuple]:
    large_tensor = np.random.default_rng(0).normal(size=5000).tolist()
    steps = {
        0: None,
        250: [1.0, 2.0, 4.0],
        500: [NAN, None, 1.0, 3.0, INF],
        750: [0.0, 0.0],
        1000: large_tensor,
        1250: [],
    }
    names = [
        "net_lstm0_weight",
        "gradient/net_lstm0_bias",
        "net_lstm0_bias",
        "net_LSTM0_weight",
        "gradient/dense",
    ]
    dumps = [
        ("job", name, step, elements)
        for name in names
        for step, elements in steps.items()
    ]
    return dumps + dumps[:12] + [("other job", names[0], 0, [NAN])]
