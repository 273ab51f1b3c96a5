"""Tests for the gradient-boosted and recurrent forecasters and Bayesian hyperparameter search."""

import dataclasses
import datetime
import json

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from plumecast.plans import sql
from plumecast.settings import (
    BoostingSettings,
    NetworkSettings,
    NetworkTuningSettings,
    TrainingSettings,
)
from tests.comparing import run_sql

RECORD_SCHEMA = (
    "id int, targets array<double>, dynamic_feat array<array<double>>, cat array<int>"
)
SMALL_TRAINING_SETTINGS = TrainingSettings(
    boosting=BoostingSettings(trees=8, depth=2, learning_rate=0.3),
    network=NetworkSettings(
        layers=1, cells=16, embedding=3, learning_rate=0.01, epochs=15
    ),
)


@pytest.mark.parametrize(
    "wrong",
    [
        {"objective": "accuracy"},
        {"epochs": (20, 10)},
        {"parallel_trials": 6},
        {
            "learning_rate": (0.01, 0.01),
            "epochs": (1, 1),
            "cells": (4, 4),
            "context_length": (9, 9),
        },
    ],
)
def test_rejects_invalid_tuning_settings(wrong):
    with pytest.raises(ValueError):
        NetworkTuningSettings(**wrong)
