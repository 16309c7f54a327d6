"""Marketing-mix attribution: scoring with an imported coefficient workbook, splitting
predicted units among drivers, valuing them in money, rolling them up, and return on
media spend.

Data flow: the panel is shuffled once by market to build the series drivers; scoring
and attribution are row-local projections; roll-ups aggregate with map-side combine.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwright.functions.columns import month_label, quarter_label, safe_div, year_label
from mixwright.operators import attribution as attr
from mixwright.plans import mix as mix_sql
from mixwright.plans.panel import BASE_VARS, CHANNELS, KEYS, driver_table, panel_by_week, panel_rows, scaled_drivers
from mixwright.session import job_dir
from mixwright.sources.tables import read_table, write_parquet

log = logging.getLogger(__name__)

SPEND_KEYS = ("market_id", "week_start")


def import_prior_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the imported coefficient workbook into (term, market_id, beta, model_version)."""
    return attr.parse_coefficient_labels(read_table(spark, data_dir, "prior_coefficients"))


def _drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drivers that the workbook's terms name, on the scale that its coefficients were fitted on."""
    return scaled_drivers(driver_table(panel_by_week(spark, data_dir), index_source=panel_rows(spark, data_dir)))


def _coefs(spark: SparkSession, data_dir: str) -> attr.Coefficients:
    return attr.Coefficients.from_frame(import_prior_coefficients(spark, data_dir))


def coefficient_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear predictor and predicted units of every market-week from the workbook."""
    return attr.score(_drivers(spark, data_dir), _coefs(spark, data_dir), KEYS)


def attribution_base_impact(spark: SparkSession, data_dir: str, base_vars: Sequence[str] = BASE_VARS,
                            prices: DataFrame | None = None) -> DataFrame:
    """Base and impact contributions of each term to each market-week's predicted units.

    ``prices``, one row per market-week, adds its ``price`` to the contributions. It is joined
    while a market-week is still one row, not one for each term.
    """
    drivers, keys = _drivers(spark, data_dir), KEYS
    if prices is not None:
        drivers, keys = drivers.join(prices, list(KEYS), "left"), (*KEYS, "price")
    return attr.base_impact(drivers, _coefs(spark, data_dir), keys, base_vars)


def _rules(drivers: DataFrame, data_dir: str) -> dict[str, str]:
    """Actions of the rules that name a column of ``drivers``."""
    rules = read_table(drivers.sparkSession, data_dir, "baseline_rules").select("parameters", "action")
    return {r["parameters"]: r["action"] for r in rules.where(F.col("parameters").isin(drivers.columns)).collect()}


def baseline_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One baseline value per driver with a rule: mean, median, mode, min, max, a number,
    zero or as-is, over all market-weeks."""
    drivers = _drivers(spark, data_dir)
    return attr.baseline_values(drivers, _rules(drivers, data_dir))


def attribution_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of predicted units over a baseline scenario, split among drivers with rules."""
    drivers = _drivers(spark, data_dir)
    coefs = _coefs(spark, data_dir)
    vals = attr.baseline_values(drivers, _rules(drivers, data_dir)).collect()
    baselines = {r["parameter"]: (r["rule"], r["baseline"]) for r in vals}
    return attr.versus_baseline(drivers, coefs, KEYS, baselines)


def panel_prices(panel: DataFrame) -> DataFrame:
    """Selling price per market-week: sales_dollars / units (null for 0 or missing units)."""
    return panel.select(*KEYS, safe_div(F.col("sales_dollars"), F.col("units")).alias("price"))


def attribution_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions valued at the market-week's own price."""
    contrib = attribution_base_impact(spark, data_dir, prices=panel_prices(panel_by_week(spark, data_dir)))
    return attr.with_revenue(contrib, None, KEYS).drop("prediction")


def rollup_contributions(contrib: DataFrame) -> DataFrame:
    """Sum contributions by week, quarter and year per market and term, with each sum's
    share of the summed prediction over the market's rows in the period."""
    t = F.col("week_start")
    levels = F.explode(F.array(
        F.struct(F.lit("week").alias("level"), F.date_format(t, "yyyy-MM-dd").alias("period")),
        F.struct(F.lit("quarter").alias("level"), quarter_label(t).alias("period")),
        F.struct(F.lit("year").alias("level"), year_label(t).alias("period")),
    )).alias("lp")
    # Every term has one row per market-week carrying that row's prediction, so the
    # prediction summed within (period, market, term) is the market's period total:
    # one aggregate, no join back.
    sums = (contrib.select(levels, "market_id", "term", "kind", "units", "prediction")
            .groupBy("lp.level", "lp.period", "market_id", "term", "kind")
            .agg(F.sum("units").alias("units"), F.sum("prediction").alias("_p")))
    return sums.select("level", "period", "market_id", "term", "kind", "units",
                       safe_div(F.col("units"), F.col("_p")).alias("pct_units"))


def contribution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions by week, quarter and year with each term's share of predicted units."""
    return rollup_contributions(attribution_base_impact(spark, data_dir))


def spend_columns(spend: DataFrame) -> list[str]:
    return [c for c in spend.columns if c not in SPEND_KEYS]


def spend_levels(week: str = "week_start") -> Column:
    """The month, quarter and year of a week, and the whole span, as rows of (level, period) in ``lp``."""
    t = F.col(week)
    return F.explode(F.array(
        F.struct(F.lit("month").alias("level"), month_label(t).alias("period")),
        F.struct(F.lit("quarter").alias("level"), quarter_label(t).alias("period")),
        F.struct(F.lit("year").alias("level"), year_label(t).alias("period")),
        F.struct(F.lit("overall").alias("level"), F.lit("overall").alias("period")),
    )).alias("lp")


def spend_by_period_frame(spend: DataFrame) -> DataFrame:
    levels = spend_levels()
    cols = spend_columns(spend)
    # Sum the wide columns first (one partial aggregate per period), then unpivot the
    # small result: the fact rows are never multiplied by the channel count.
    agg = (spend.select(levels, *cols).groupBy("lp.level", "lp.period")
           .agg(*[F.coalesce(F.sum(F.col(c)), F.lit(0.0)).alias(c) for c in cols]))
    return agg.unpivot(["level", "period"], cols, "channel", "spend")


def spend_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media spend per channel by month, quarter, year and overall."""
    return spend_by_period_frame(read_table(spark, data_dir, "mix_spend"))


def match_channels(channels: Sequence[str], columns: Sequence[str], sep: str = "_") -> list[tuple[str, str | None]]:
    """Exact name first, else the first column whose text before its first separator
    equals the channel, else None."""
    out = []
    for ch in channels:
        hit = ch if ch in columns else next((c for c in columns if c.split(sep, 1)[0] == ch), None)
        out.append((ch, hit))
    return out


def channel_spend_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which spend column of mix_spend belongs to each media channel."""
    spend = read_table(spark, data_dir, "mix_spend")
    pairs = match_channels(CHANNELS, spend_columns(spend))
    return spark.createDataFrame(pairs, "channel string, spend_column string")


CHANNEL_OF_TERM = r"^(?:S_)?(.*?)(?:_[0-9]+_adstock|_lag_[0-9]+)?$"


def term_channel(term: str) -> str:
    return re.match(CHANNEL_OF_TERM, term).group(1)


def _matched_spend(spend: DataFrame, pairs: list[tuple[str, str | None]]) -> DataFrame:
    """Long (market_id, week_start, channel, spend) over matched spend columns only."""
    matched = [(ch, col) for ch, col in pairs if col is not None]
    arr = F.array(*[F.struct(F.lit(ch).alias("channel"), F.col(f"`{col}`").cast("double").alias("spend"))
                    for ch, col in matched])
    return spend.select(*SPEND_KEYS, F.inline(arr))


def roi_table(revenue: DataFrame, spend: DataFrame, pairs: list[tuple[str, str | None]]) -> DataFrame:
    """ROI and efficiency per matched channel over the given rows."""
    channel = F.regexp_extract(F.col("term"), CHANNEL_OF_TERM, 1)
    rev = (revenue.where(F.col("kind") == "impact").select(channel.alias("channel"), "revenue")
           .groupBy("channel").agg(F.sum("revenue").alias("revenue")))
    sp = _matched_spend(spend, pairs).groupBy("channel").agg(F.sum("spend").alias("spend"))
    chans = revenue.sparkSession.createDataFrame([(c,) for c, col in pairs if col is not None], "channel string")
    j = chans.join(rev, "channel", "left").join(sp, "channel", "left").select(
        "channel", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("spend", F.lit(0.0)).alias("spend"))
    tot = j.agg(F.sum("revenue").alias("tr"), F.sum("spend").alias("ts"))
    return j.crossJoin(F.broadcast(tot)).select(
        "channel", "revenue", "spend", safe_div("revenue", "spend").alias("roi"),
        safe_div(safe_div("revenue", "tr"), safe_div("spend", "ts")).alias("efficiency"))


def channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue attributed to each media channel over its spend, and share ratio."""
    spend = read_table(spark, data_dir, "mix_spend")
    pairs = match_channels(CHANNELS, spend_columns(spend))
    revenue = attr.with_revenue(attribution_base_impact(spark, data_dir),
                                panel_prices(panel_by_week(spark, data_dir)), KEYS)
    return roi_table(revenue, spend, pairs)


CURVE_STEPS = [round(-0.9 + 0.1 * i, 1) for i in range(30)]


def curves_table(revenue: DataFrame, spend: DataFrame, pairs, coefs: attr.Coefficients,
                 panel: DataFrame) -> DataFrame:
    """Revenue per channel over 30 spend levels, for the latest calendar year."""
    latest = panel.agg(F.year(F.max("week_start")).alias("_y"))
    rev = revenue.join(F.broadcast(latest), F.year("week_start") == F.col("_y")).drop("_y")
    sp = spend.join(F.broadcast(latest), F.year("week_start") == F.col("_y")).drop("_y")
    base = roi_table(rev, sp, pairs)
    betas = {}
    for term in sorted(coefs.fixed):
        betas.setdefault(term_channel(term), coefs.fixed[term])
    bdf = revenue.sparkSession.createDataFrame(
        [(c, betas.get(c)) for c, col in pairs if col is not None], "channel string, beta double")
    ks = F.explode(F.array(*[F.lit(k) for k in CURVE_STEPS])).alias("k")
    j = base.join(bdf, "channel").select("channel", "revenue", "spend", "beta", ks)
    one_k = F.lit(1.0) + F.col("k")
    return j.select("channel", F.bround("k", 1).alias("k"), (F.col("spend") * one_k).alias("new_spend"),
                    (F.col("revenue") * F.pow(one_k, F.col("beta"))).alias("sales_log_log"),
                    (F.col("revenue") * (F.exp(F.col("beta") * one_k) - F.lit(1.0))).alias("sales_semi_log"))


def response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's latest-year revenue projected over spend changes of -90% .. +200%."""
    spend = read_table(spark, data_dir, "mix_spend")
    pairs = match_channels(CHANNELS, spend_columns(spend))
    panel = panel_by_week(spark, data_dir)
    revenue = attr.with_revenue(attribution_base_impact(spark, data_dir), panel_prices(panel), KEYS)
    return curves_table(revenue, spend, pairs, _coefs(spark, data_dir), panel)


def mix_attribution_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attribute, value, roll up, and derive ROI and response curves; writes each table.

    The row-level contribution table is written once and every later step reads it, so
    the attribution is computed a single time and lineage stays short.
    """
    out = out_dir or job_dir(spark, "mix_attribution")
    panel = panel_by_week(spark, data_dir)
    coefs = _coefs(spark, data_dir)
    drivers = _drivers(spark, data_dir)
    contrib = attr.base_impact(drivers, coefs, KEYS, BASE_VARS)
    revenue = attr.with_revenue(contrib, panel_prices(panel), KEYS)
    write_parquet(revenue, f"{out}/contributions")
    rows = spark.read.parquet(f"{out}/contributions")
    spend = read_table(spark, data_dir, "mix_spend")
    pairs = match_channels(CHANNELS, spend_columns(spend))
    write_parquet(roi_table(rows, spend, pairs), f"{out}/roi")
    write_parquet(curves_table(rows, spend, pairs, coefs, panel), f"{out}/response_curves")
    write_parquet(rollup_contributions(rows), f"{out}/rollup")
    return spark.read.parquet(f"{out}/rollup")


SPEND_BY_PERIOD_SQL = """
WITH l AS (
  SELECT * FROM mix_spend UNPIVOT INCLUDE NULLS (spend FOR channel IN
    (tv_national, tv_local, radio, digital_display, digital_video, social, print, search))
), p AS (
  SELECT 'month' AS level, CAST(year(week_start) AS VARCHAR) || '-' || CAST(month(week_start) AS VARCHAR) AS period,
         channel, spend FROM l
  UNION ALL SELECT 'quarter', CAST(year(week_start) AS VARCHAR) || '-Q' || CAST(quarter(week_start) AS VARCHAR),
         channel, spend FROM l
  UNION ALL SELECT 'year', CAST(year(week_start) AS VARCHAR), channel, spend FROM l
  UNION ALL SELECT 'overall', 'overall', channel, spend FROM l
)
SELECT level, period, channel, coalesce(sum(spend), 0) AS spend FROM p GROUP BY ALL
"""


# Reference SQL (DuckDB) stating scoring, attribution and roll-up by definition: the
# features are rebuilt from the raw panel (adstock as a sum over earlier weeks), so these
# check the whole chain from table to contribution.
COEFFICIENT_SCORE_SQL = mix_sql.coefficient_score_sql()
ATTRIBUTION_BASE_IMPACT_SQL = mix_sql.base_impact_sql()
BASELINE_VALUES_SQL = mix_sql.baseline_values_sql()
ATTRIBUTION_VS_BASELINE_SQL = mix_sql.versus_baseline_sql()
CONTRIBUTION_ROLLUP_SQL = "WITH bi AS (" + ATTRIBUTION_BASE_IMPACT_SQL + """), lv AS (
  SELECT 'week' AS level, strftime(week_start, '%Y-%m-%d') AS period, * FROM bi
  UNION ALL SELECT 'quarter', CAST(year(week_start) AS VARCHAR) || '-Q' || CAST(quarter(week_start) AS VARCHAR), *
  FROM bi
  UNION ALL SELECT 'year', CAST(year(week_start) AS VARCHAR), * FROM bi
)
SELECT level, period, market_id, term, kind, sum(units) AS units, sum(units) / nullif(sum(prediction), 0) AS pct_units
FROM lv GROUP BY level, period, market_id, term, kind
"""
ATTRIBUTION_REVENUE_SQL = "WITH bi AS (" + ATTRIBUTION_BASE_IMPACT_SQL + "), " + \
    mix_sql.panel_sql_ctes() + """, price AS (
  SELECT market_id, week_start, sales_dollars / nullif(units, 0) AS price FROM panel
)
SELECT bi.market_id, bi.week_start, term, kind, units, units * price AS revenue, units / nullif(prediction, 0) AS pct_units
FROM bi LEFT JOIN price USING (market_id, week_start)
"""

CHANNEL_ROI_SQL = "WITH bi AS (" + ATTRIBUTION_BASE_IMPACT_SQL + "), " + \
    mix_sql.panel_sql_ctes() + """, price AS (
  SELECT market_id, week_start, sales_dollars / nullif(units, 0) AS price FROM panel
), rev AS (
  SELECT regexp_extract(term, '^(?:S_)?(.*?)(?:_[0-9]+_adstock|_lag_[0-9]+)?$', 1) AS channel,
         sum(units * price) AS revenue
  FROM bi LEFT JOIN price USING (market_id, week_start) WHERE kind = 'impact' GROUP BY 1
), sp AS (
  SELECT 'tv' AS channel, sum(tv_national) AS spend FROM mix_spend
  UNION ALL SELECT 'radio', sum(radio) FROM mix_spend
  UNION ALL SELECT 'digital', sum(digital_display) FROM mix_spend
  UNION ALL SELECT 'social', sum(social) FROM mix_spend
  UNION ALL SELECT 'print', sum(print) FROM mix_spend
  UNION ALL SELECT 'search', sum(search) FROM mix_spend
), j AS (
  SELECT sp.channel, coalesce(rev.revenue, 0) AS revenue, coalesce(sp.spend, 0) AS spend
  FROM sp LEFT JOIN rev USING (channel)
), t AS (SELECT sum(revenue) AS tr, sum(spend) AS ts FROM j)
SELECT channel, revenue, spend, revenue / nullif(spend, 0) AS roi,
       (revenue / nullif(tr, 0)) / nullif(spend / nullif(ts, 0), 0) AS efficiency
FROM j, t
"""
RESPONSE_CURVES_SQL = "WITH bi AS (" + ATTRIBUTION_BASE_IMPACT_SQL + "), " + \
    mix_sql.panel_sql_ctes() + """, latest AS (SELECT year(max(week_start)) AS y FROM panel),
price AS (SELECT market_id, week_start, sales_dollars / nullif(units, 0) AS price FROM panel),
rev AS (
  SELECT regexp_extract(term, '^(?:S_)?(.*?)(?:_[0-9]+_adstock|_lag_[0-9]+)?$', 1) AS channel,
         sum(units * price) AS revenue
  FROM bi LEFT JOIN price USING (market_id, week_start)
  WHERE kind = 'impact' AND year(week_start) = (SELECT y FROM latest) GROUP BY 1
), ls AS (SELECT * FROM mix_spend WHERE year(week_start) = (SELECT y FROM latest)),
sp AS (
  SELECT 'tv' AS channel, sum(tv_national) AS spend FROM ls
  UNION ALL SELECT 'radio', sum(radio) FROM ls
  UNION ALL SELECT 'digital', sum(digital_display) FROM ls
  UNION ALL SELECT 'social', sum(social) FROM ls
  UNION ALL SELECT 'print', sum(print) FROM ls
  UNION ALL SELECT 'search', sum(search) FROM ls
), j AS (
  SELECT sp.channel, coalesce(rev.revenue, 0) AS revenue, coalesce(sp.spend, 0) AS spend
  FROM sp LEFT JOIN rev USING (channel)
), fixed AS (
  SELECT term_label AS term, beta FROM prior_coefficients
  WHERE NOT regexp_full_match(term_label, '(.*)_market_id\\[''(.*)''\\]') AND term_label <> 'global_intercept'
), cb AS (
  SELECT regexp_extract(term, '^(?:S_)?(.*?)(?:_[0-9]+_adstock|_lag_[0-9]+)?$', 1) AS channel, arg_min(beta, term) AS beta
  FROM fixed GROUP BY 1
), ks AS (SELECT CAST(round(-0.9 + 0.1 * i, 1) AS DOUBLE) AS k FROM range(0, 30) t(i))
SELECT j.channel, k, spend * (1 + k) AS new_spend, revenue * power(1 + k, beta) AS sales_log_log,
       revenue * (exp(beta * (1 + k)) - 1) AS sales_semi_log
FROM j LEFT JOIN cb USING (channel) CROSS JOIN ks
"""

IMPORT_PRIOR_COEFFICIENTS_SQL = """
SELECT CASE WHEN regexp_full_match(term_label, '(.*)_market_id\\[''(.*)''\\]')
            THEN regexp_extract(term_label, '^(.*)_market_id\\[''(.*)''\\]$', 1) ELSE term_label END AS term,
       CASE WHEN regexp_full_match(term_label, '(.*)_market_id\\[''(.*)''\\]')
            THEN regexp_extract(term_label, '^(.*)_market_id\\[''(.*)''\\]$', 2) END AS market_id,
       beta, trim(model_version) AS model_version
FROM prior_coefficients
"""
