"""Boosted trees on panels with missing drivers."""

from __future__ import annotations

import pytest

from mixwright.plans import learners
from mixwright.plans.panel import KEYS, panel_by_week, with_split


def test_boosted_trees_predict_every_test_week(spark, sf01):
    weeks = with_split(panel_by_week(spark, sf01)).where("split = 'test'").select(*KEYS)
    got = learners.boosted_trees_units(spark, sf01).where("prediction is not null").select(*KEYS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, weeks.collect()))


def test_importances_cover_all_drivers(spark, sf01):
    rows = learners.feature_importance(spark, sf01).collect()
    assert {r["column_name"] for r in rows} == set(learners.TREE_FEATURES)
    assert sum(r["importance"] for r in rows) == pytest.approx(1)
