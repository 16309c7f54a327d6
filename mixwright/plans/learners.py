"""Model families beyond linear least squares: gradient-boosted trees, tree feature
importance, a cross-validated grid search and a mixed-effects model with per-market
random slopes.

Trees and the grid search use Spark MLlib estimators, which train from distributed
rows. The mixed model is fitted from one row of sums per market (see ``operators.mixed``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwright.functions.columns import finite_or_null
from mixwright.operators.mixed import fit_mixed
from mixwright.plans.mix import contiguous_folds, lasso_design
from mixwright.plans.panel import CHANNELS, KEYS, panel_by_week, with_split
from mixwright.session import job_dir

TREE_FEATURES = (*CHANNELS, "avg_price", "competitor_price", "acv_distribution", "holiday")
MISSING_FLAGS = tuple(f"{c}_missing" for c in TREE_FEATURES)


def _tree_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every market-week; a missing driver gets its mean over the training weeks and a flag."""
    p = with_split(panel_by_week(spark, data_dir))
    p = p.select(*KEYS, "split", finite_or_null("units").alias("label"),
                 *[finite_or_null(c).alias(c) for c in TREE_FEATURES])
    means = p.where(F.col("split") == "train").agg(*[F.avg(c).alias(c) for c in TREE_FEATURES]).first()
    return p.select(*KEYS, "split", "label", *[F.coalesce(c, F.lit(float(means[c] or 0.0))).alias(c) for c in TREE_FEATURES],
                    *[F.col(c).isNull().cast("double").alias(flag) for c, flag in zip(TREE_FEATURES, MISSING_FLAGS)])


def _gbt(seed: int = 42) -> Pipeline:
    asm = VectorAssembler(inputCols=[*TREE_FEATURES, *MISSING_FLAGS], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=50, maxDepth=4, seed=seed)
    return Pipeline(stages=[asm, gbt])


def boosted_trees_units(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Gradient-boosted regression trees for weekly units, trained on training weeks;
    predictions for every market in the test weeks."""
    d = _tree_rows(spark, data_dir).cache()
    train = d.where((F.col("split") == "train") & F.col("label").isNotNull())
    model = _gbt(seed).fit(train)
    out = job_dir(spark, "boosted_trees_units")
    model.write().overwrite().save(f"{out}/model")
    pred = model.transform(d.where(F.col("split") == "test"))
    return pred.select(*KEYS, F.col("label").alias("actual"), "prediction")


def feature_importance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Drivers ranked by their importance in a boosted tree ensemble for weekly units; a
    driver's importance includes that of its missing flag."""
    d = _tree_rows(spark, data_dir)
    train = d.where((F.col("split") == "train") & F.col("label").isNotNull())
    model = _gbt(seed).fit(train)
    imp = model.stages[-1].featureImportances.toArray().reshape(2, -1).sum(axis=0)
    rows = sorted(zip(TREE_FEATURES, imp), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(c, float(v), i + 1) for i, (c, v) in enumerate(rows)],
                                 "column_name string, importance double, rank int")


def model_search(spark: SparkSession, data_dir: str, folds: int = 3,
                 reg_params: Sequence[float] = (0.0, 0.001, 0.01, 0.1),
                 elastic_net: Sequence[float] = (0.0, 0.5, 1.0)) -> DataFrame:
    """Grid search over penalised linear models of log units with contiguous time folds;
    leaderboard by mean CV RMSE, best setting refitted on all training rows and scored on
    the test weeks."""
    d, drivers, base = lasso_design(spark, data_dir)
    d = d.where(F.col("y").isNotNull())
    train = contiguous_folds(d.where(F.col("split") == "train"), folds, ["week_start", "market_id"]).cache()
    asm = VectorAssembler(inputCols=drivers, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="y")
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).addGrid(lr.elasticNetParam, list(elastic_net)).build()
    ev = RegressionEvaluator(labelCol="y", predictionCol="prediction", metricName="rmse")
    cv = CrossValidator(estimator=Pipeline(stages=[asm, lr]), estimatorParamMaps=grid, evaluator=ev,
                        foldCol="fold", parallelism=4)
    model = cv.fit(train)
    test_rmse = ev.evaluate(model.transform(d.where(F.col("split") == "test")))
    rows = []
    for pm, metric in zip(grid, model.avgMetrics):
        rows.append((float(pm[lr.regParam]), float(pm[lr.elasticNetParam]), float(metric)))
    rows.sort(key=lambda r: (r[2], r[0], r[1]))
    out = [(i + 1, a, b, m, i == 0, test_rmse if i == 0 else None) for i, (a, b, m) in enumerate(rows)]
    train.unpersist()
    base.unpersist()
    return spark.createDataFrame(out, "rank int, reg_param double, elastic_net double, cv_rmse double, "
                                      "best boolean, test_rmse double")


# ----------------------------------------------------------------------------- mixed effects

RANDOM_TERMS = ("avg_price",)


def mix_mixed_effects_model(spark: SparkSession, data_dir: str, random_terms: Sequence[str] = RANDOM_TERMS) -> DataFrame:
    """Mixed model of log units by restricted maximum likelihood: fixed effects for the scaled drivers (no
    intercept) and random slopes per market.

    Rows by ``kind``: ``fixed`` effects (null for a driver that others explain), each market's ``random``
    slopes, as deviations from the fixed effect, and the ``variance`` components.
    """
    d, drivers, base = lasso_design(spark, data_dir)
    y = F.when(F.col("units") > 0, F.log("units")).otherwise(F.lit(0.0))
    rows = d.where((F.col("split") == "train") & F.col("units").isNotNull()).select("market_id", *drivers, y.alias("_y"))
    fit = fit_mixed(rows, "market_id", drivers, "_y", random_terms)
    base.unpersist()
    out = [(t, None, "fixed", None if np.isnan(b) else float(b)) for t, b in zip(drivers, fit.beta, strict=True)]
    for i, t in enumerate(random_terms):
        out.append((f"var_{t}", None, "variance", float(fit.covariance[i, i])))
        out += [(f"cov_{t}_{other}", None, "variance", float(fit.covariance[i, j])) for j, other in enumerate(random_terms[:i])]
    out.append(("residual_variance", None, "variance", fit.variance))
    fixed = spark.createDataFrame(out, "term string, market_id string, kind string, beta double")
    return fixed.unionByName(fit.slopes.select("term", F.col("grp").alias("market_id"), F.lit("random").alias("kind"), "beta"))
