"""Per-box outputs and the jobs on top of them; scoring with other models."""

from __future__ import annotations

import math

import numpy as np
import pytest

from perivox.functions.scoring import score_with_model
from perivox.plans import models
from perivox.plans.extraction import EXTRACT_CHUNK_FEATURES_SQL
from tests.conftest import data_dir


def test_any_model_with_posteriors_scores(spark):
    rows = [(1, [0.0, 0.0]), (2, [3.0, 4.0]), (3, [math.nan, 0.0]), (4, [math.inf, 0.0]), (5, [900.0, 900.0])]
    points = spark.createDataFrame(rows, "point_id long, embedding array<float>")
    means = np.array([[0.0, 0.0], [3.0, 4.0], [np.nan, np.nan]])
    found = {r.point_id: r for r in score_with_model(
        points, models.NearestMeans(means), ["a", "b", "c"]).collect()}
    assert math.isclose(found[1].b_posterior, math.exp(-12.5) / (1 + math.exp(-12.5)))
    assert [found[n].pred_label for n in range(1, 6)] == ["a", "b", None, None, "b"]
    assert found[5].b_posterior == 1 and found[5].c_posterior == 0 and found[3].a_posterior is None
    empty = models.NearestMeans(np.full((3, 2), np.nan))
    assert {r.pred_label for r in score_with_model(points, empty, ["a", "b", "c"]).collect()} == {None}


def test_component_counts_are_tested_on_every_labelled_point(spark):
    found = {r.components: r for r in models.choose_component_count(spark, data_dir("sf0.1")).collect()}
    assert sorted(found) == [8, 16, 32, 64]
    assert len({r.n_points for r in found.values()}) == 1
    assert found[64].accuracy > found[8].accuracy and found[64].accuracy > 0.6
