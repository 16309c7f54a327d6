"""Small worked cases with known results for the core operators."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixwright.operators import attribution as attr
from mixwright.operators import features as fe
from mixwright.operators import profile, series
from mixwright.plans import sales
from mixwright.plans.attribution import CURVE_STEPS, curves_table, rollup_contributions


def _series(spark, values):
    return spark.createDataFrame([("m", i, None if v is None else float(v)) for i, v in enumerate(values)],
                                 "k string, t int, x double")


def test_adstock_half_life_one(spark):
    out = series.add_adstocks(_series(spark, [100, 0, 0, 50]), ["k"], "t", [("x", 1, "a")]).orderBy("t")
    assert [r["a"] for r in out.collect()] == pytest.approx([100, 50, 25, 62.5])


def test_adstock_null_counts_as_zero_but_stays_null(spark):
    out = series.add_adstocks(_series(spark, [100, None, 0]), ["k"], "t", [("x", 1, "a")]).orderBy("t")
    assert [r["a"] for r in out.collect()] == [100.0, None, 25.0]


def test_trailing_sum(spark):
    out = _series(spark, [1, 2, 3, 4]).select("t", series.trailing_sum("x", 3, ["k"], "t").alias("s")).orderBy("t")
    assert [r["s"] for r in out.collect()] == [1, 3, 6, 9]


def test_zero_filled_lag(spark):
    out = _series(spark, [1, None, 3]).select("t", series.lag_zero_filled("x", 1, ["k"], "t").alias("l")).orderBy("t")
    assert [r["l"] for r in out.collect()] == [0, 1, 0]


def test_fill_backward_then_forward(spark):
    out = _series(spark, [None, 1, None, 3, None]).select(
        "t", series.fill_backward_forward("x", ["k"], "t").alias("f")).orderBy("t")
    assert [r["f"] for r in out.collect()] == [1, 1, 3, 3, 3]


def test_quantile_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 7)], "u double")
    edges = fe.quantile_edges(df, "u", 5)
    out = df.select("u", fe.bin_index("u", edges).alias("b")).orderBy("u")
    assert [r["b"] for r in out.collect()] == [0, 0, 1, 2, 3, 4]


def test_quantile_bins_reject_repeated_edges(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (2.0,)], "u double")
    with pytest.raises(ValueError):
        fe.quantile_edges(df, "u", 5)


def test_saturation_curve(spark):
    v = spark.range(1).select(series.saturate(F.lit(100.0), F.lit(10.0), 0.01).alias("s")).collect()[0]["s"]
    assert v == pytest.approx(6.321206, abs=1e-6)


def test_information_value(spark):
    rows = [("a", 0)] * 3 + [("a", 1)] + [("b", 0)] + [("b", 1)] * 3
    df = spark.createDataFrame(rows, "lvl string, y int")
    out = profile.information_value(df, ["lvl"], "y").collect()
    assert out[0]["iv"] == pytest.approx(1.098612, abs=1e-6)


def test_correlation_ratio(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0), ("b", 5.0), ("b", 6.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = profile.correlation_ratio(df, ["v"], "g").collect()[0]
    assert out["eta"] == pytest.approx(0.878310, abs=1e-6)


def _attribution_input(spark):
    df = spark.createDataFrame([("m", "2019-01-07", 2.0, 3.0, 1.0)], "market_id string, week_start string, b1 double, "
                                                                     "i1 double, i2 double")
    coefs = attr.Coefficients(1.0, {"b1": 0.5, "i1": 0.2, "i2": -0.1})
    return df, coefs


def test_base_impact_known_case(spark):
    df, coefs = _attribution_input(spark)
    out = {r["term"]: r for r in attr.base_impact(df, coefs, ["market_id", "week_start"], ["b1"]).collect()}
    assert out["global_intercept"]["prediction"] == pytest.approx(12.182494, abs=1e-6)
    assert out["global_intercept"]["units"] == pytest.approx(2.718282, abs=1e-6)
    assert out["b1"]["units"] == pytest.approx(4.670774, abs=1e-6)
    assert out["i1"]["units"] == pytest.approx(5.965405, abs=1e-6)
    assert out["i2"]["units"] == pytest.approx(-1.171967, abs=1e-6)
    assert sum(r["units"] for r in out.values()) == pytest.approx(12.182494, abs=1e-6)
    assert {r["kind"] for t, r in out.items() if t.startswith("i")} == {"impact"}


def test_revenue_is_the_same_when_prices_come_first(spark):
    # Made-up market-weeks for the test: missing keys, a repeated row, and missing or absent prices.
    keys = ["market_id", "week_start"]
    rows = [("m", "w1", 2.0, 3.0, 1.0), ("m", "w1", 2.0, 3.0, 1.0), ("m", "w2", None, 3.0, 1.0),
            (None, "w1", 2.0, 3.0, 1.0), ("n", None, 2.0, 3.0, 1.0), ("n", "w1", 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "market_id string, week_start string, b1 double, i1 double, i2 double")
    prices = spark.createDataFrame([("m", "w1", 2.5), ("m", "w2", 2.0), (None, "w1", 9.0), ("x", "w1", 1.0)],
                                   "market_id string, week_start string, price double")
    coefs = _attribution_input(spark)[1]
    late = attr.with_revenue(attr.base_impact(df, coefs, keys, ["b1"]), prices, keys)
    early = attr.with_revenue(attr.base_impact(df.join(prices, keys, "left"), coefs, [*keys, "price"], ["b1"]), None, keys)
    assert early.columns == late.columns
    assert sorted(map(repr, early.collect())) == sorted(map(repr, late.collect()))
    assert early.where("revenue is not null").count() == 9


def test_versus_baseline_known_case(spark):
    df, coefs = _attribution_input(spark)
    baselines = {"b1": ("as is", None), "i1": ("number", 1.0), "i2": ("number", 0.0)}
    out = {r["term"]: r for r in attr.versus_baseline(df, coefs, ["market_id", "week_start"], baselines).collect()}
    assert set(out) == {"i1", "i2"}
    assert out["i1"]["baseline_prediction"] == pytest.approx(9.025013, abs=1e-6)
    assert out["i1"]["units"] == pytest.approx(4.336565, abs=1e-6)
    assert out["i2"]["units"] == pytest.approx(-1.179084, abs=1e-6)
    total = out["i1"]["units"] + out["i2"]["units"]
    assert total == pytest.approx(out["i1"]["prediction"] - out["i1"]["baseline_prediction"], abs=1e-9)


def test_baseline_rules_parse():
    assert attr.parse_baseline_rule(" Mean ") == ("mean", None)
    assert attr.parse_baseline_rule("") == ("zero", 0.0)
    assert attr.parse_baseline_rule("As Is") == ("as is", None)
    assert attr.parse_baseline_rule("-1") == ("number", -1.0)
    assert attr.parse_baseline_rule("0.5") == ("number", 0.5)
    with pytest.raises(ValueError):
        attr.parse_baseline_rule("average")


def test_baseline_mode_is_smallest_most_frequent(spark):
    df = spark.createDataFrame([(3.0,), (1.0,), (3.0,), (1.0,), (2.0,), (4.0,)], "x double")
    out = attr.baseline_values(df, {"x": "mode", "missing": "mean"}).collect()
    assert [(r["parameter"], r["rule"], r["baseline"]) for r in out] == [("x", "mode", 1.0)]


def test_response_curve_known_case(spark):
    rev = spark.createDataFrame([("m", "2019-06-03", "S_tv_2_adstock", "impact", 1000.0)],
                                "market_id string, week_start string, term string, kind string, revenue double") \
        .withColumn("week_start", F.to_date("week_start"))
    spend = spark.createDataFrame([("m", "2019-06-03", 400.0)], "market_id string, week_start string, tv_national double") \
        .withColumn("week_start", F.to_date("week_start"))
    panel = spend.select("week_start")
    coefs = attr.Coefficients(0.0, {"S_tv_2_adstock": 0.5})
    out = {r["k"]: r for r in curves_table(rev, spend, [("tv", "tv_national")], coefs, panel).collect()}
    assert sorted(out) == CURVE_STEPS
    assert out[0.5]["sales_log_log"] == pytest.approx(1224.744871, abs=1e-6)
    assert out[0.5]["sales_semi_log"] == pytest.approx(1117.000017, abs=1e-6)
    assert out[0.5]["new_spend"] == pytest.approx(600.0)


def test_rollup_grains_agree(spark):
    rows = [("m", f"2019-0{m}-0{d}", t, "base", float(v), 10.0) for m, d in ((1, 7), (2, 4), (4, 1))
            for t, v in (("global_intercept", 1.0), ("x", 2.0))]
    df = spark.createDataFrame(rows, "market_id string, week_start string, term string, kind string, units double, "
                                     "prediction double").withColumn("week_start", F.to_date("week_start"))
    out = rollup_contributions(df).collect()
    by = {(r["level"], r["period"], r["term"]): r for r in out}
    assert by[("quarter", "2019-Q1", "x")]["units"] == pytest.approx(4.0)
    assert by[("quarter", "2019-Q1", "x")]["pct_units"] == pytest.approx(0.2)
    assert by[("year", "2019", "x")]["units"] == pytest.approx(6.0)
    assert by[("week", "2019-04-01", "x")]["units"] == pytest.approx(2.0)


def test_distributed_quantiles_match_exact_percentile(spark):
    from mixwright.operators.quantiles import exact_quantiles
    # Made-up values with repeats, negatives, zeros and a hot value.
    vals = [(-5.5,), (0.0,), (0.0,), (3.25,), (3.25,), (1e6,), (2.0,), (None,)] + [(7.0,)] * 50 + \
        [(float(i) / 7,) for i in range(200)]
    df = spark.createDataFrame([("a",) + v for v in vals] + [("b", 1.0), ("b", 2.0)], "g string, x double")
    qs = [0.0, 0.002, 0.1, 0.25, 0.5, 0.9, 0.998, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, "x", qs, ["g"]).collect()}
    ref = df.groupBy("g").agg(F.percentile("x", F.array(*[F.lit(q) for q in qs])).alias("p")).collect()
    for r in ref:
        for q, v in zip(qs, r["p"]):
            assert got[(r["g"], q)] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_scoring_takes_any_number_of_market_effects(spark):
    n = 110_000
    market = F.format_string("m%06d", "id")
    effect = lambda term, beta: spark.range(n).select(F.lit(term).alias("term"), market.alias("market_id"), beta.alias("beta"))
    table = (spark.createDataFrame([(attr.INTERCEPT, None, 1.0), ("x", None, 0.5)], "term string, market_id string, beta double")
             .unionByName(effect(attr.GROUP_INTERCEPT, F.col("id") / n)).unionByName(effect("x", F.lit(0.25))))
    rows = spark.createDataFrame([("m055000", 2.0), ("elsewhere", 2.0)], "market_id string, x double")
    eta = {r["market_id"]: r["eta"] for r in attr.score(rows, attr.Coefficients.from_frame(table), ["market_id"]).collect()}
    assert eta == pytest.approx({"m055000": 1.0 + 0.5 + 2 * 0.75, "elsewhere": 2.0})


def test_weekly_lags_go_by_rows_over_missing_weeks(spark):
    weeks = [datetime.date(2018, 1, 1) + datetime.timedelta(weeks=w) for w in (0, 1, 2, 5, 6, 9, 10, 11, 20)]
    social = spark.createDataFrame([(1, w, i) for i, w in enumerate(weeks)], "theme_id long, week_start date, total_post long")
    search = spark.createDataFrame([(1, w, "google", 10 * i) for i, w in enumerate(weeks)],
                                   "theme_id long, week_start date, platform string, search_volume long")
    got = sorted((r["week_start"], r["total_post"], r["google_platform"]) for r in sales.platform_week_features(social, search).collect())
    assert got == [(weeks[7], 0, 60), (weeks[8], 1, 70)]


def test_lines_of_an_unknown_day_are_quarantined(spark):
    raw = spark.createDataFrame([(k, 1, 1, 1.0, 1, 1.0, None) for k in (20180101, 19000101, 20181301)], sales.POS_SCHEMA)
    good, bad = sales.split_pos_sales(raw)
    assert good.count() == 1 and sorted(r[0] for r in bad.collect()) == [19000101, 20181301]
