"""Random splits and lasso models of the marketing-mix panel."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from mixwright.plans import attribution, lasso, mix, preparation
from mixwright.sources.tables import read_table


def test_random_split_has_its_size_and_follows_the_seed(spark, sf001, tmp_path):
    chosen = lambda folder, seed: {tuple(r)[:2] for r in preparation.panel_random_split(spark, folder, seed=seed).where("split = 'test'").collect()}
    rows = preparation.panel_random_split(spark, sf001).count()
    first = chosen(sf001, 42)
    assert len(first) == math.ceil(0.2 * rows)
    read_table(spark, sf001, "mix_panel").orderBy("units").repartition(3).write.parquet(f"{tmp_path}/mix_panel.parquet")
    assert chosen(str(tmp_path), 42) == first != chosen(sf001, 7)


def test_loglog_coefficients_meet_the_conditions_of_a_lasso(spark, sf01):
    got = {r["term"]: r["beta"] for r in lasso.mix_loglog_model(spark, sf01).collect()}
    d, drivers, base = mix.lasso_design(spark, sf01)
    rows = [r for r in d.where("split = 'train' and y is not null").select("y", *drivers).collect()]
    base.unpersist()
    x = np.array([[r[c] if c == "holiday" else math.log1p(r[c]) for c in drivers] for r in rows])
    beta = np.array([got[c] for c in drivers])
    rest = np.array([r["y"] for r in rows]) - got["global_intercept"] - x @ beta
    pull = (x - x.mean(axis=0)).T @ rest / len(rest)
    assert abs(rest.mean()) < 1e-6
    penalty = np.abs(pull[beta != 0])
    assert np.allclose(pull[beta != 0], np.sign(beta[beta != 0]) * penalty.mean(), atol=1e-5)
    assert (np.abs(pull[beta == 0]) <= penalty.mean() + 1e-5).all()


def test_lasso_attribution_adds_up(spark, sf001, tmp_path):
    returns = lasso.lasso_attribution_job(spark, sf001, str(tmp_path)).collect()
    rows = spark.read.parquet(f"{tmp_path}/contributions").collect()
    coefs = {r["term"]: r["beta"] for r in spark.read.parquet(f"{tmp_path}/coefficients").collect()}
    weeks, units, revenue = defaultdict(float), defaultdict(float), defaultdict(float)
    for r in rows:
        weeks[r["market_id"], r["week_start"], r["prediction"]] += r["units"]
        units[r["term"]] += r["units"]
        revenue[r["term"]] += r["revenue"] or 0.0
    assert all(total == pytest.approx(key[2]) for key, total in weeks.items())
    assert {r["term"] for r in rows} == set(coefs)

    spend = read_table(spark, sf001, "mix_spend").toPandas()
    overall = {r["channel"]: r for r in returns if r["level"] == "overall"}
    for channel, column in attribution.match_channels(attribution.CHANNELS, list(spend.columns)):
        term, r = f"S_{channel}_2_adstock", overall[channel]
        assert r["units"] == pytest.approx(units[term]) and r["revenue"] == pytest.approx(revenue[term])
        assert r["spend"] == pytest.approx(spend[column].sum()) and r["roi"] == pytest.approx(revenue[term] / spend[column].sum())
    for level in ("month", "quarter", "year"):
        assert sum(r["revenue"] for r in returns if r["level"] == level) == pytest.approx(sum(r["revenue"] for r in overall.values()))
