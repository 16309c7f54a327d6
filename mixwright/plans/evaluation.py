"""Evaluation of stored model predictions (the ``holdout_scores`` table): error
metrics, actual-versus-predicted series, residual flags and indices, classification
quality, ranking curves, model comparison and a saved exploration view.

Each analysis that SQL can state also carries its reference SQL (DuckDB dialect, over
tables registered under their own names); the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixwright.functions.columns import finite_or_null
from mixwright.operators import evaluate as ev
from mixwright.operators import profile as prof
from mixwright.plans.panel import KEYS, panel_by_week, panel_sql_ctes
from mixwright.sources.tables import read_table

SCORE_KEYS = ("model_name", "market_id", "week_start")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def regression_metrics(spark: SparkSession, data_dir: str, n_features: int = 10) -> DataFrame:
    """RMSE, MAPE, WMAPE, R2 and adjusted R2 of each model for train, test and all weeks."""
    s = _scores(spark, data_dir)
    splits = F.explode(F.array(F.col("split"), F.lit("full"))).alias("split")
    d = s.select("model_name", splits, "actual", "predicted")
    out = ev.regression_metrics(d, ["model_name", "split"], n_features=n_features,
                                no_adjusted=F.col("split") == "test")
    return out.select("model_name", "split", "n", "rmse", "mape", "wmape", "r2", "adj_r2")


REGRESSION_METRICS_SQL = """
WITH s AS (
  SELECT model_name, split, actual, predicted FROM holdout_scores WHERE actual IS NOT NULL
  UNION ALL
  SELECT model_name, 'full' AS split, actual, predicted FROM holdout_scores WHERE actual IS NOT NULL
), a AS (
  SELECT model_name, split, count(*) AS n,
         sqrt(avg((predicted - actual) * (predicted - actual))) AS rmse,
         100 * avg(CASE WHEN actual <> 0 THEN abs(predicted - actual) / abs(actual) END) AS mape,
         100 * sum(abs(predicted - actual)) / nullif(sum(abs(actual)), 0) AS wmape,
         1 - sum((predicted - actual) * (predicted - actual)) / nullif(var_pop(actual) * count(*), 0) AS r2
  FROM s GROUP BY model_name, split
)
SELECT model_name, split, n, rmse, mape, wmape, r2,
       CASE WHEN split <> 'test' THEN 1 - (1 - r2) * (n - 1) / nullif(n - 10 - 1, 0) END AS adj_r2
FROM a
"""


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted units per model, split and week, summed over markets."""
    return (_scores(spark, data_dir).groupBy("model_name", "split", "week_start")
            .agg(F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted"),
                 F.count("*").alias("n_markets")))


ACTUAL_VS_PREDICTED_SQL = """
SELECT model_name, split, week_start, sum(actual) AS actual, sum(predicted) AS predicted,
       count(*) AS n_markets
FROM holdout_scores GROUP BY model_name, split, week_start
"""


def _flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.residual_flags(_scores(spark, data_dir), SCORE_KEYS, ["model_name"], band=0.3, min_actual=100.0)


def residual_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over, under or within a 30% band for each prediction with actual above 100."""
    return _flags(spark, data_dir).select(*SCORE_KEYS, "rel_error", "flag", "flag_count")


RESIDUAL_FLAGS_SQL = """
WITH f AS (
  SELECT model_name, market_id, week_start, (predicted - actual) / actual AS rel_error,
         CASE WHEN predicted > actual * (1 + 0.3) THEN 'over'
              WHEN predicted < actual * (1 - 0.3) THEN 'under' ELSE 'within' END AS flag
  FROM holdout_scores WHERE actual > 100
)
SELECT model_name, market_id, week_start, rel_error, flag,
       count(*) OVER (PARTITION BY model_name, flag) AS flag_count
FROM f
"""


def residual_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each price tier's share among over/under/within rows against its share
    of all flagged rows."""
    out = ev.share_index(_flags(spark, data_dir), ["model_name"], "flag", "price_tier")
    return out.select("model_name", "flag", "price_tier", "n", "index")


RESIDUAL_INDEX_SQL = """
WITH f AS (
  SELECT model_name, price_tier,
         CASE WHEN predicted > actual * (1 + 0.3) THEN 'over'
              WHEN predicted < actual * (1 - 0.3) THEN 'under' ELSE 'within' END AS flag
  FROM holdout_scores WHERE actual > 100
), c AS (
  SELECT model_name, flag, price_tier, count(*) AS n FROM f GROUP BY ALL
)
SELECT model_name, flag, price_tier, n,
       CAST(round(100.0 * (n / sum(n) OVER (PARTITION BY model_name, flag))
            / (sum(n) OVER (PARTITION BY model_name, price_tier) / sum(n) OVER (PARTITION BY model_name))) AS BIGINT)
         AS "index"
FROM c
"""


def confusion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each price tier's share within TP, TN, FP and FN of the stock-out
    predictions against its share of the model's rows."""
    s = _scores(spark, data_dir)
    d = s.select("model_name", "price_tier",
                 ev.confusion_cell(F.col("oos_flag"), (F.col("oos_prob") > 0.5).cast("int")).alias("cell"))
    return ev.share_index(d, ["model_name"], "cell", "price_tier").select(
        "model_name", "cell", "price_tier", "n", "index")


CONFUSION_INDEX_SQL = """
WITH f AS (
  SELECT model_name, price_tier,
         CASE WHEN oos_flag = 1 AND oos_prob > 0.5 THEN 'TP'
              WHEN oos_flag = 0 AND NOT (oos_prob > 0.5) THEN 'TN'
              WHEN oos_flag = 0 AND oos_prob > 0.5 THEN 'FP' ELSE 'FN' END AS cell
  FROM holdout_scores
), c AS (
  SELECT model_name, cell, price_tier, count(*) AS n FROM f GROUP BY ALL
)
SELECT model_name, cell, price_tier, n,
       CAST(round(100.0 * (n / sum(n) OVER (PARTITION BY model_name, cell))
            / (sum(n) OVER (PARTITION BY model_name, price_tier) / sum(n) OVER (PARTITION BY model_name))) AS BIGINT)
         AS "index"
FROM c
"""


ERROR_DRIVERS = ("avg_price", "competitor_price", "acv_distribution")


def error_density_by_driver(spark: SparkSession, data_dir: str, drivers: Sequence[str] = ERROR_DRIVERS) -> DataFrame:
    """Where models err along continuous drivers: each driver's density among over-, under- and well-predicted
    rows, and in each confusion cell. The groups of a model, analysis and driver share one grid."""
    flag = F.when(F.col("actual") > 100, ev.residual_flag("actual", "predicted", 0.3))
    cell = ev.confusion_cell(F.col("oos_flag"), (F.col("oos_prob") > 0.5).cast("int"))
    analyses = F.array(F.struct(F.lit("residual").alias("analysis"), flag.alias("grp")), F.struct(F.lit("confusion").alias("analysis"), cell.alias("grp")))
    panel = panel_by_week(spark, data_dir).select(*KEYS, *[finite_or_null(c).alias(c) for c in drivers])
    rows = _scores(spark, data_dir).select("model_name", *KEYS, F.inline(analyses)).where("grp is not null").join(panel, list(KEYS))
    long = rows.unpivot(["model_name", "analysis", "grp"], list(drivers), "column_name", "value")
    found = prof.kernel_density(long, ["model_name", "analysis", "grp", "column_name"], ["model_name", "analysis", "column_name"])
    return found.select("model_name", "analysis", "grp", "column_name", "grid_index", "x", "n", "density")


ERROR_DENSITY_SQL = "WITH " + panel_sql_ctes() + """, r AS (
  SELECT model_name, market_id, week_start, 'residual' AS analysis,
         CASE WHEN predicted > actual * 1.3 THEN 'over' WHEN predicted < actual * 0.7 THEN 'under' ELSE 'within' END AS grp
  FROM holdout_scores WHERE actual > 100
  UNION ALL
  SELECT model_name, market_id, week_start, 'confusion',
         CASE WHEN oos_prob > 0.5 THEN CASE WHEN oos_flag = 1 THEN 'TP' ELSE 'FP' END WHEN oos_flag = 0 THEN 'TN' ELSE 'FN' END
  FROM holdout_scores
), l AS (
  SELECT * FROM (SELECT r.*, avg_price, competitor_price, acv_distribution FROM r JOIN panel USING (market_id, week_start))
  UNPIVOT (v FOR column_name IN (avg_price, competitor_price, acv_distribution)) WHERE NOT isnan(v) AND NOT isinf(v)
), e AS (
  SELECT model_name, analysis, column_name, min(v) AS lo, max(v) AS hi FROM l GROUP BY ALL
), s AS (
  SELECT model_name, analysis, grp, column_name, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h
  FROM l GROUP BY ALL HAVING count(*) > 1 AND min(v) < max(v)
), g AS (
  SELECT s.*, i AS grid_index, lo + (hi - lo) * i / 99 AS x FROM s JOIN e USING (model_name, analysis, column_name), range(100) t(i)
)
SELECT model_name, analysis, grp, column_name, CAST(grid_index AS INTEGER) AS grid_index, x, n,
       sum(exp(-0.5 * pow((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN l USING (model_name, analysis, grp, column_name) GROUP BY model_name, analysis, grp, column_name, grid_index, x, n, h
"""


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall, F1 variants and log loss of each
    model's stock-out predictions per split."""
    return ev.classification_metrics(_scores(spark, data_dir), ["model_name", "split"], "oos_flag", "oos_prob",
                                     threshold)


CLASSIFICATION_METRICS_SQL = """
WITH c AS (
  SELECT model_name, split, count(*)::DOUBLE AS n,
         count_if(oos_flag = 1 AND oos_prob > 0.5)::DOUBLE AS tp,
         count_if(oos_flag = 0 AND NOT oos_prob > 0.5)::DOUBLE AS tn,
         count_if(oos_flag = 0 AND oos_prob > 0.5)::DOUBLE AS fp,
         count_if(oos_flag = 1 AND NOT oos_prob > 0.5)::DOUBLE AS fn,
         -avg(oos_flag * ln(oos_prob) + (1 - oos_flag) * ln(1 - oos_prob)) AS log_loss
  FROM holdout_scores GROUP BY model_name, split
), r AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
            coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0
  FROM c
), f AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0
  FROM r
)
SELECT model_name, split, coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy, (r1 + r0) / 2 AS balanced_accuracy,
       p1 AS precision, r1 AS recall, f1, (f1 + f0) / 2 AS f1_macro,
       coalesce((f1 * (tp + fn) + f0 * (tn + fp)) / nullif(n, 0), 0) AS f1_weighted, log_loss
FROM f
"""


def ranking_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall curves with AUC and average precision per model on test weeks."""
    s = _scores(spark, data_dir).where(F.col("split") == "test")
    return ev.ranking_curves(s, ["model_name"], "oos_flag", "oos_prob")


RANKING_CURVES_SQL = """
WITH c AS (
  SELECT model_name, oos_prob AS threshold, count_if(oos_flag = 1) AS pos, count_if(oos_flag <> 1) AS neg
  FROM holdout_scores WHERE split = 'test' GROUP BY model_name, oos_prob
), r AS (
  SELECT model_name, threshold,
         sum(pos) OVER (PARTITION BY model_name ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY model_name ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER (PARTITION BY model_name) AS p, sum(neg) OVER (PARTITION BY model_name) AS nn
  FROM c
), m AS (
  SELECT model_name, threshold, tp / nullif(p, 0) AS tpr, fp / nullif(nn, 0) AS fpr,
         tp / nullif(tp + fp, 0) AS precision, tp / nullif(p, 0) AS recall
  FROM r
), d AS (
  SELECT *, (fpr - coalesce(lag(fpr) OVER w, 0)) * (tpr + coalesce(lag(tpr) OVER w, 0)) / 2 AS a_part,
            (recall - coalesce(lag(recall) OVER w, 0)) * precision AS p_part
  FROM m WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC)
)
SELECT model_name, threshold, tpr, fpr, precision, recall,
       sum(a_part) OVER (PARTITION BY model_name) AS auc, sum(p_part) OVER (PARTITION BY model_name) AS ap
FROM d
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period MAE, MSE, RMSE, median absolute error and R2 of every model, ranked by MAE."""
    s = _scores(spark, data_dir).where(F.col("split") == "test")
    summ = ev.error_summary(s, ["model_name"])
    # One row per model: the ranking window runs over a handful of rows.
    rank = F.row_number().over(Window.orderBy(F.col("mae").asc_nulls_last(), F.col("model_name")))
    return summ.select("model_name", "mae", "mse", "rmse", "median_ae", "r2", rank.alias("rank"))


MODEL_COMPARISON_SQL = """
WITH a AS (
  SELECT model_name, avg(abs(predicted - actual)) AS mae, avg((predicted - actual) * (predicted - actual)) AS mse,
         median(abs(predicted - actual)) AS median_ae,
         1 - sum((predicted - actual) * (predicted - actual)) / nullif(var_pop(actual) * count(*), 0) AS r2
  FROM holdout_scores WHERE split = 'test' AND actual IS NOT NULL GROUP BY model_name
)
SELECT model_name, mae, mse, sqrt(mse) AS rmse, median_ae, r2,
       CAST(row_number() OVER (ORDER BY mae NULLS LAST, model_name) AS INTEGER) AS rank
FROM a
"""


def segment_explore(spark: SparkSession, data_dir: str, models: Sequence[str] | None = None) -> DataFrame:
    """Saved view: test-period actuals, predictions and mean stock-out probability per
    week and price tier for the chosen models (all by default), sorted by week."""
    s = _scores(spark, data_dir).where(F.col("split") == "test")
    if models is not None:
        s = s.where(F.col("model_name").isin(list(models)))
    out = s.groupBy("model_name", "week_start", "price_tier").agg(
        F.sum("actual").alias("actual_sum"), F.sum("predicted").alias("predicted_sum"),
        F.avg("oos_prob").alias("mean_prob"), F.count("*").alias("n"))
    return out.orderBy("week_start", "model_name", F.col("price_tier").asc_nulls_first())


SEGMENT_EXPLORE_SQL = """
SELECT model_name, week_start, price_tier, sum(actual) AS actual_sum, sum(predicted) AS predicted_sum,
       avg(oos_prob) AS mean_prob, count(*) AS n
FROM holdout_scores WHERE split = 'test'
GROUP BY model_name, week_start, price_tier
ORDER BY week_start, model_name, price_tier NULLS FIRST
"""


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, level count, tied modes and date span of each text column of the
    model scores table."""
    return prof.categorical_profile(_scores(spark, data_dir), ["model_name", "market_id", "split", "price_tier"],
                                    "week_start")


CATEGORICAL_PROFILE_SQL = """
WITH l AS (
  SELECT column_name, value, week_start FROM (
    SELECT 'model_name' AS column_name, model_name AS value, week_start FROM holdout_scores
    UNION ALL SELECT 'market_id', market_id, week_start FROM holdout_scores
    UNION ALL SELECT 'split', split, week_start FROM holdout_scores
    UNION ALL SELECT 'price_tier', price_tier, week_start FROM holdout_scores)
), v AS (
  SELECT column_name, value, count(*) AS cnt FROM l GROUP BY ALL
), m AS (
  SELECT column_name, max(cnt) AS mx FROM v WHERE value IS NOT NULL GROUP BY column_name
), modes AS (
  SELECT v.column_name, list(value ORDER BY value) AS modes FROM v JOIN m USING (column_name)
  WHERE value IS NOT NULL AND cnt = mx GROUP BY v.column_name
), s AS (
  SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS missing, count(*) AS n,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_levels,
         min(week_start) FILTER (WHERE value IS NOT NULL) AS first_date,
         max(week_start) FILTER (WHERE value IS NOT NULL) AS last_date
  FROM l GROUP BY column_name
)
SELECT s.column_name, missing, missing / n AS missing_frac, n_levels, coalesce(modes, []) AS modes,
       first_date, last_date
FROM s LEFT JOIN modes USING (column_name)
"""
