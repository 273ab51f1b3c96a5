"""Test jobs on small synthetic inputs with hand-calculated expected results."""

import json
import math
from datetime import date, datetime

import pytest

from plumecast.plans import bundles, monitoring, serving, stored_runs
from plumecast.storage import published
from tests.building import write_tables

RMSE = "test:RMSE"
EVE, FIRST = date(2016, 11, 30), date(2016, 12, 1)


def may_datetime(day):
    return datetime(2019, 5, day)


def assert_rows(result_df, expected):
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert sorted(map(tuple, result_df.collect())) == [
        tuple(map(approx_if_float, row)) for row in sorted(expected)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    bundle = {
        "shap_feature_names": ["wind", "heat", "dust"],
        "shap_base_values": [10, 20],
        "shap_data": [[1, 2, 3], [4, 5, 6]],
        "shap_values": [[3, -1, 0], [-2, 2, 0]],
        "shap_interaction_values": [
            [[2, 1, 0], [1, -2, 0], [0, 0, 0]],
            [[1, -3, 0], [-3, 5, 0], [0, 0, 0]],
        ],
    }

    def make_reply(quantiles, **extra_fields):
        return json.dumps({"predictions": [{"quantiles": quantiles, **extra_fields}]})

    # Station 104 has values 10, 20, 30, 40 and 50, giving center 30 and scale 20. The date range covers all of 2019.
    days = ["1/1/2019", "1/6/2019", "29/12/2019", "30/12/2019", "31/12/2019"]
    start = date(2019, 1, 1)
    origin = date(2019, 12, 29)
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        attribution_bundles=[(7, "s", "O3", EVE, json.dumps(bundle))],
        training_jobs=[
            (
                "forecaster-train-a",
                1,
                may_datetime(2),
                "Completed",
                "out",
                [(RMSE, 0.5)],
            ),
            (
                "forecaster-train-b",
                1,
                may_datetime(2),
                "Completed",
                "out",
                [("train:final_loss", 3), (RMSE, 1), (RMSE, 0.1)],
            ),
            ("forecaster-train-c", 1, may_datetime(3), "Failed", "out", [(RMSE, 0.2)]),
            (
                "forecaster-train-d",
                2,
                may_datetime(1),
                "Completed",
                "out",
                [(RMSE, math.nan), ("test:mean_wQuantileLoss", 4)],
            ),
            (
                "tuner-late",
                1,
                may_datetime(2),
                "Completed",
                "out",
                [(RMSE, 0.3)],
                "search",
                RMSE,
            ),
            (
                "tuner-soon",
                1,
                may_datetime(1),
                "Completed",
                "out/",
                [(RMSE, 0.3)],
                "search",
                RMSE,
            ),
            (
                "tuner-stopped",
                1,
                may_datetime(1),
                "Stopped",
                "out",
                [(RMSE, 0.1)],
                "search",
                RMSE,
            ),
        ],
        saved_models=[
            ("forecaster-1", 1, may_datetime(1), "out", "out/forecaster-train-a/m"),
            ("forecaster-2", 1, may_datetime(1), "out", "out/forecaster-train-b/m"),
            ("Forecaster-3", 1, may_datetime(9), "out", "out/forecaster-train-a/m"),
            ("forecaster-4", 2, may_datetime(1), "out", "out/forecaster-train-c"),
            (
                "forecaster-5",
                3,
                may_datetime(1),
                "out",
                "elsewhere/forecaster-train-a/m",
            ),
        ],
        feature_files=[
            (1, "target", ",O3_s_1\n2016-11-30,0.5\n2016-12-01,\n2016-11-30,9"),
            (1, "covariate", ",O3_s_1_dynamicFeat\n2016-12-01,0.25"),
            (1, "od_label", ",O3_s_1_dynamicFeat\n2016-01-01,1\n2016-11-30,5"),
            (1, "scaler", '{"center": [10], "scale": [4]}'),
        ],
        channel_lines=[
            (
                1,
                "train",
                1,
                '{"start":"2019-01-01 00:00:00","target":[1,2]},"cat":[0,1]',
            )
        ],
        readings=[(n, day, "104", 10.0 * (n + 1)) for n, day in enumerate(days)]
        + [(9, days[0], "104_b", 7.0)],
        forecast_requests=[
            (1, "104", "NO2", date(2019, 6, 1), origin, 80),
            (2, "104", "no2", start, origin, 80),
            (3, "104", "NO2", start, origin, 50),
            (4, "104", "NO2", start, date(2019, 11, 16), 60),
            (5, "104", "NO2", date(2019, 8, 19), origin, 80),
            (6, "104_b", "NO2", date(2019, 8, 18), date(2019, 11, 17), 90),
            (7, "104", "NO2", start, None, 80),
        ],
        forecast_replies=[
            (1, 4, make_reply({"0.5": [0]})),
            *[
                (
                    2,
                    1,
                    make_reply(
                        {"0.9": [1, 0.5, 2], "0.1": [-1, -1], "0.5": [0, 0, 1]},
                        samples=[[0, 2], [1, 0]],
                    ),
                )
            ]
            * 2,
            (3, 6, make_reply({"0.05": [-1], "0.5": [0]})),
            (4, 1, '{"error": "busy"}'),
            *(
                (request_id + 10, request_id, make_reply({"0.5": [0]}))
                for request_id in (2, 3, 7, 8)
            ),
        ],
    )


def test_latest_run_metrics(spark, data_dir):
    expected = [
        (1, "forecaster-train-b", may_datetime(2), None, 3, 1),
        (2, "forecaster-train-d", may_datetime(1), 4, None, None),
    ]
    assert_rows(monitoring.latest_run_metrics(spark, data_dir), expected)


def test_promotion_gate(spark, data_dir):
    expected = [
        (1, "forecaster-2", "forecaster-train-b", 1, False),
        (2, "forecaster-4", "forecaster-train-c", 0.2, True),
        (3, "forecaster-5", None, None, False),
    ]
    assert_rows(monitoring.promotion_gate(spark, data_dir), expected)


def test_best_tuned_model_path(spark, data_dir):
    expected = [
        (1, "search", 2, "tuner-soon", RMSE, 0.3, "out//tuner-soon/output/model.tar.gz")
    ]
    assert_rows(monitoring.best_tuned_model_path(spark, data_dir), expected)


def test_global_feature_importance(spark, data_dir):
    expected = [("wind", 2.5, 1), ("heat", 1.5, 2), ("dust", 0, 3)]
    assert_rows(
        bundles.global_feature_importance(spark, data_dir),
        [(7, "s", "O3", *row) for row in expected],
    )


def test_local_explanation(spark, data_dir):
    expected = [
        ("heat", 5, 2, 20, 20, "up", 1),
        ("wind", 4, -2, 20, 20, "down", 2),
        ("dust", 6, 0, 20, 20, "none", 3),
    ]
    assert_rows(
        bundles.local_explanation(spark, data_dir),
        [(7, "s", "O3", *row) for row in expected],
    )


def test_attribution_heatmap(spark, data_dir):
    feature_order = ["wind", "heat", "dust"]
    expected = [
        (7, EVE, feature_order, [3, -1, 0], 10, 12),
        (7, FIRST, feature_order, [-2, 2, 0], 20, 20),
    ]
    assert_rows(bundles.attribution_heatmap(spark, data_dir), expected)


def test_feature_dependence(spark, data_dir):
    expected = [
        (EVE, "wind", 1, 3, "heat", 2),
        (EVE, "heat", 2, -1, "wind", 1),
        (EVE, "dust", 3, 0, "heat", 2),
    ]
    expected += [
        (FIRST, "wind", 4, -2, "heat", 5),
        (FIRST, "heat", 5, 2, "wind", 4),
        (FIRST, "dust", 6, 0, "heat", 5),
    ]
    assert_rows(
        bundles.feature_dependence(spark, data_dir), [(7, *row) for row in expected]
    )


def test_decision_paths(spark, data_dir):
    expected = [
        (EVE, "dust", 1, 0, 10),
        (EVE, "heat", 2, -1, 9),
        (EVE, "wind", 3, 3, 12),
    ]
    expected += [
        (FIRST, "dust", 1, 0, 20),
        (FIRST, "heat", 2, 2, 22),
        (FIRST, "wind", 3, -2, 20),
    ]
    assert_rows(
        bundles.decision_paths(spark, data_dir), [(7, *row) for row in expected]
    )


def test_interaction_dependence(spark, data_dir):
    expected = [
        ("dust", "dust", 6, 6, 0),
        ("dust", "heat", 6, 5, 0),
        ("dust", "wind", 6, 4, 0),
    ]
    expected += [
        ("heat", "heat", 5, 5, 5),
        ("heat", "wind", 5, 4, -6),
        ("wind", "wind", 4, 4, 1),
    ]
    result_df = bundles.interaction_dependence(spark, data_dir).filter(
        "day = '2016-12-01'"
    )
    assert_rows(result_df, [(7, FIRST, *row) for row in expected])


def test_interaction_summary(spark, data_dir):
    ranked_pairs = [
        ("heat", "wind", False, 4),
        ("heat", "heat", True, 3.5),
        ("wind", "wind", True, 1.5),
    ]
    ranked_pairs += [
        ("dust", "dust", True, 0),
        ("dust", "heat", False, 0),
        ("dust", "wind", False, 0),
    ]
    expected = [(7, "s", "O3", *row, rank) for rank, row in enumerate(ranked_pairs, 1)]
    assert_rows(bundles.interaction_summary(spark, data_dir), expected)


def test_feature_view(spark, data_dir):
    expected = [
        (1, 0, "s_1", "O3", EVE, 12, None, 1, None),
        (1, 0, "s_1", "O3", FIRST, None, 0.25, None, None),
    ]
    assert_rows(stored_runs.feature_view(spark, data_dir, days=2), expected)


def test_validate_forecast_requests(spark, data_dir):
    rejected = {
        2: "unknown_series",
        3: "bad_confidence",
        4: "bad_forecast_day",
        5: "bad_context_start",
    }
    expected = [
        (request_id, status, None, None, None)
        for request_id, status in (rejected | {7: "bad_forecast_day"}).items()
    ]
    expected += [(1, "ok", 0.1, 0.9, 2), (6, "ok", 0.05, 0.95, 0)]
    assert_rows(serving.validate_forecast_requests(spark, data_dir), expected)


def test_quarantines_invalid_replies_with_reason(spark, data_dir, folder):
    assert (
        serving.publish_forecast_replies(spark, data_dir, folder.path).count()
        == 1 + 3 + 1
    )
    expected = [
        (4, 1, "no_quantiles"),
        (12, 2, "unknown_series"),
        (13, 3, "bad_confidence"),
    ]
    expected += [(17, 7, "no_forecast_day"), (18, 8, "unknown_request")]
    assert_rows(published(folder).read_table("quarantine"), expected)


def test_reply_subrange_quantiles(spark, data_dir):
    # After inverse scaling, the two sample paths are [30, 70] and [50, 30].
    expected = [
        (2, 1, 1, 2, 32.0, 40.0, 48.0),
        (2, 1, 2, 2, 41.0, 45.0, 49.0),
        (2, 2, 2, 2, 34.0, 50.0, 66.0),
    ]
    assert_rows(serving.reply_subrange_quantiles(spark, data_dir), expected)


def test_forecast_error_metrics(spark, data_dir):
    # Quantiles [10, 30, 50] and [10, 30, 40] against actuals 40 and 50 give pinball losses [3, 5, 1] and [4, 10, 9].
    expected = [
        (
            "104",
            "NO2",
            2,
            math.sqrt((10**2 + 20**2) / 2),
            2 * (9 / 3 + 23 / 3) / 90,
            0.5,
        )
    ]
    assert_rows(serving.forecast_error_metrics(spark, data_dir), expected)
