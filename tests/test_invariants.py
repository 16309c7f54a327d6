"""Laws the queries must satisfy on the project tables, and brute-force comparisons."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from mixwright.plans import attribution, evaluation, mix, profiling, sales
from mixwright.streaming import pos_sales


def test_contributions_sum_to_prediction(spark, sf01):
    c = attribution.attribution_base_impact(spark, sf01)
    sums = c.groupBy("market_id", "week_start").agg(F.sum("units").alias("s"), F.first("prediction").alias("p"))
    bad = sums.where(F.col("p").isNotNull() & ~F.isnan("p") & ~F.isnan("s") & F.col("s").isNotNull()
                     & (F.abs(F.col("s") - F.col("p")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("p"))))
    assert bad.count() == 0


def test_contribution_rollup_grains_agree(spark, sf01):
    r = attribution.contribution_rollup(spark, sf01)
    week = r.where("level = 'week'").groupBy("market_id", "term", F.substring("period", 1, 4).alias("y")) \
        .agg(F.sum("units").alias("w"))
    year = r.where("level = 'year'").select("market_id", "term", F.col("period").alias("y"), F.col("units").alias("t"))
    j = week.join(year, ["market_id", "term", "y"])
    bad = j.where(~(F.isnan("w") | F.isnan("t")) & (F.abs(F.col("w") - F.col("t")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("t"))))
    assert bad.count() == 0


def test_spend_by_period_levels_add_up(spark, sf01):
    spend = attribution.spend_by_period(spark, sf01)
    tot = {r["channel"]: r["spend"] for r in spend.where("level = 'overall'").collect()}
    for level in ("month", "quarter", "year"):
        got = {r["channel"]: r["s"] for r in spend.where(F.col("level") == level).groupBy("channel")
               .agg(F.sum("spend").alias("s")).collect()}
        for ch, v in tot.items():
            assert got[ch] == pytest.approx(v, rel=1e-9)


def test_channel_spend_match(spark, sf01):
    got = {r["channel"]: r["spend_column"] for r in attribution.channel_spend_match(spark, sf01).collect()}
    assert got == {"tv": "tv_national", "radio": "radio", "digital": "digital_display", "social": "social",
                   "print": "print", "search": "search"}


def test_seasonal_index_weighted_mean_is_one(spark, sf01):
    idx = mix.seasonal_index_query(spark, sf01)
    p = mix.panel_rows(spark, sf01).where("units is not null")
    wk = p.groupBy(F.weekofyear("week_start").alias("period")).agg(F.count("*").alias("n"))
    j = idx.where("level = 'weekly'").join(wk, "period")
    row = j.agg((F.sum(F.col("s_index") * F.col("n")) / F.sum("n")).alias("m")).collect()[0]
    assert row["m"] == pytest.approx(1.0, rel=1e-9)


def test_stratified_split_sizes(spark, sf01):
    feats = sales.theme_week_features(spark, sf01)
    s = sales.split_frame(feats, seed=7)
    n = s.count()
    test = s.where("split = 'test'").count()
    assert test == math.ceil(0.2 * n)
    for r in s.groupBy("stratum").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect():
        assert abs(r["t"] - 0.2 * r["n"]) < 1
    again = sales.split_frame(feats, seed=7)
    assert sorted(map(tuple, s.select(*sales.FEATURE_KEYS, "split").collect())) == \
        sorted(map(tuple, again.select(*sales.FEATURE_KEYS, "split").collect()))


def test_key_overlap_laws(spark, sf01):
    rows = {(r["source_a"], r["source_b"]): r for r in sales.theme_key_overlap(spark, sf01).collect()}
    assert len(rows) == 12
    for (a, b), r in rows.items():
        assert r["either"] == r["only_a"] + r["only_b"] + r["both"]
        assert rows[(b, a)]["only_a"] == r["only_b"]


def test_upsert_does_not_depend_on_batches(spark, sf01, tmp_path):
    raw = sales.read_pos_sales(spark, sf01)
    a = pos_sales.upsert_batches(spark, raw, str(tmp_path / "a"), n_batches=3).select(*pos_sales.STATE_COLUMNS)
    b = pos_sales.upsert_batches(spark, raw.unionByName(raw), str(tmp_path / "b"), n_batches=5) \
        .select(*pos_sales.STATE_COLUMNS)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    # Re-running over a finished state applies nothing new and changes nothing.
    c = pos_sales.upsert_batches(spark, raw, str(tmp_path / "a"), n_batches=3).select(*pos_sales.STATE_COLUMNS)
    assert c.exceptAll(a).count() == 0


def test_partitions_are_written_from_one_computation(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(n):
        computed.add(1)
        return n

    rows = spark.range(1000).select(
        F.expr("make_date(2024, 1 + CAST(id % 12 AS INT), 1)").alias(pos_sales.PART),
        F.expr("make_date(2024, 1 + CAST(id % 12 AS INT), 8)").alias(pos_sales.WEEK),
        F.udf(counted, "long")("id").alias("product_id"))
    pos_sales._write_parts(rows, str(tmp_path / "parts"))
    assert computed.value == 1000
    assert spark.read.parquet(str(tmp_path / "parts")).count() == 1000


def test_merge_returns_its_months_and_keeps_the_others(spark, tmp_path):
    # Made-up sales lines for the test: missing values, a line that comes twice and a late correction.
    schema = ("date date, store_id long, product_id long, sales_dollars_value double, sales_units_value long, "
              "sales_lbs_value double, load_ts timestamp_ntz")

    def lines(*rows):
        return spark.createDataFrame(
            [(date(2024, m, 9), store, 7, None, units, None, datetime(2024, 6, load)) for m, store, units, load in rows], schema)

    def kept(state):
        return {(r["date"].month, r["store_id"], r["sales_units_value"]) for r in state.collect()}

    state = str(tmp_path / "state")
    first = pos_sales.apply_batch(spark, state, lines((1, 1, 5, 1), (1, 1, 5, 1), (2, None, 3, 1), (3, 2, None, 1)))
    assert kept(first) == {(1, 1, 5), (2, None, 3), (3, 2, None)}
    second = pos_sales.apply_batch(spark, state, lines((2, None, 4, 2), (2, 3, 8, 1)))
    assert kept(second) == {(2, None, 4), (2, 3, 8)}
    plan = second._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "2024-02-01" in plan.split("PartitionFilters: ")[1].split("]")[0]
    assert kept(pos_sales.apply_batch(spark, state, lines())) == set()
    assert kept(spark.read.parquet(state)) == {(1, 1, 5), (2, None, 4), (2, 3, 8), (3, 2, None)}


def test_stream_weekly_matches_state(spark, sf01):
    weekly = pos_sales.pos_sales_stream_weekly(spark, sf01)
    lines = weekly.agg(F.sum("lines")).collect()[0][0]
    keys = sales.cleaned_pos_sales(spark, sf01).select("date", "store_id", "product_id").distinct().count()
    assert lines == keys


def test_correlation_table_bounds(spark, sf01):
    t = profiling.correlation_table(spark, sf01)
    assert t.where((F.col("corr") > 1) | (F.col("corr") < -1)).count() == 0
    n_cols = 13
    assert t.count() == n_cols * (n_cols - 1) // 2


def test_clean_pos_sales_partitions_input(spark, sf01):
    raw = sales.read_pos_sales(spark, sf01)
    good, bad = sales.split_pos_sales(raw)
    assert good.count() + bad.count() == raw.count()


def test_vendor_cleaning_ignores_case_and_space(spark):
    # Made-up vendor spellings for the test.
    rows = [(1, " private  label"), (1, "Private Label"), (2, "A "), (2, "a"), (3, ""), (3, None)]
    df = spark.createDataFrame(rows, "product_id long, vendor string")
    out = sorted((r["product_id"], r["vendor"]) for r in sales.vendor_frame(df).collect())
    assert out == [(1, "Private Label"), (2, "A"), (3, None)]


def test_theme_names_are_normalised(spark):
    # Made-up theme names for the test.
    rows = [(1, "  WILD  Salt "), (2, "   "), (3, None), (4, "CrÈme!")]
    df = spark.createDataFrame(rows, "claim_id long, claim_name string")
    out = {r["theme_id"]: r["theme_name"] for r in sales.theme_list_frame(df).collect()}
    assert out == {1: "wild salt", 2: None, 3: None, 4: "crème!"}


def test_model_metrics_are_consistent(spark, sf01):
    m = {(r["model_name"], r["split"]): r for r in evaluation.regression_metrics(spark, sf01).collect()}
    for (model, split), r in m.items():
        assert r["rmse"] >= 0
        if split == "test":
            assert r["adj_r2"] is None


def test_approx_quantiles_meet_rank_bound(spark, sf01):
    got = sales.approx_sales_quantiles(spark, sf01).toPandas()
    path = os.path.join(sf01, "pos_sales.parquet")
    con = duckdb.connect()
    con.register("g", got)
    bad = con.execute(f"""
        WITH l AS (
          SELECT product_id, 'sales_dollars_value' AS column_name, sales_dollars_value AS v FROM read_parquet('{path}')
          UNION ALL SELECT product_id, 'sales_units_value', CAST(sales_units_value AS DOUBLE) FROM read_parquet('{path}')
        ), r AS (
          SELECT g.product_id, g.column_name, g.q, g.n, g.value,
                 count(*) FILTER (WHERE l.v < g.value) + 1 AS r_lo, count(*) FILTER (WHERE l.v <= g.value) AS r_hi,
                 count(l.v) AS n_true
          FROM g JOIN l ON l.product_id = g.product_id AND l.column_name = g.column_name
          GROUP BY ALL
        )
        SELECT count(*) FILTER (WHERE n <> n_true) AS wrong_n,
               count(*) FILTER (WHERE greatest(r_lo - q * n, q * n - r_hi, 0) > 0.01 * n + 1) AS out_of_bound
        FROM r""").fetchall()[0]
    assert bad == (0, 0)


def test_approx_distinct_stores_within_five_percent(spark, sf01):
    got = sales.approx_distinct_stores(spark, sf01)
    clean = sales.cleaned_pos_sales(spark, sf01).where(F.col("sales_units_value") > 0)
    themes = sales.resolve_product_theme(spark, sf01)
    exact = (clean.join(themes, "product_id")
             .groupBy("theme_id", F.date_trunc("week", "date").cast("date").alias("week_start"))
             .agg(F.count_distinct("store_id").alias("exact"), F.count("*").alias("exact_lines")))
    j = got.join(exact, ["theme_id", "week_start"], "full").collect()
    assert all(r["lines"] == r["exact_lines"] for r in j)
    within = sum(1 for r in j if abs(r["stores"] - r["exact"]) <= 0.05 * r["exact"])
    assert within >= 0.95 * len(j)
