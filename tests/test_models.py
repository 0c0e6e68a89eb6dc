"""Delay models on the test tables: held-out quality on the later year."""

from __future__ import annotations

import os

from punctual.operators import models
from punctual.sources.tables import read_flights


def test_late_arrival_classifier_is_accurate(spark, data_root, tmp_dir):
    flights = read_flights(spark, os.path.join(data_root, "sf0.01"))
    result = models.late_arrival_model(flights, os.path.join(tmp_dir, "clf")).first()
    assert result.train_rows > 0 and result.test_rows > 0
    assert result.auc >= 0.75
    assert os.path.isdir(os.path.join(tmp_dir, "clf", "stages"))


def test_departure_delay_regression_beats_the_mean(spark, data_root, tmp_dir):
    flights = read_flights(spark, os.path.join(data_root, "sf0.01"))
    result = models.departure_delay_model(flights, os.path.join(tmp_dir, "reg")).first()
    assert result.rmse < result.baseline_rmse
