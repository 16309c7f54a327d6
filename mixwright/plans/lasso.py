"""Marketing-mix lasso models beyond the plain fit: the log-log form, and attribution of predicted sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixwright.functions.columns import safe_div
from mixwright.operators import attribution as attr
from mixwright.operators import evaluate
from mixwright.plans import attribution, mix
from mixwright.plans.panel import CHANNELS, KEYS, panel_by_week
from mixwright.session import job_dir
from mixwright.sources.tables import read_table, write_parquet

BASE = ("acv_distribution", "holiday")


def _coefficients(spark: SparkSession, intercept: float, drivers: Sequence[str], beta: Sequence[float]) -> DataFrame:
    return spark.createDataFrame([(attr.INTERCEPT, float(intercept)), *zip(drivers, map(float, beta), strict=True)], "term string, beta double")


def mix_loglog_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso of log units on logged drivers; returns coefficients and writes them, predictions and error metrics.

    Drivers are scaled to the training weeks before their log, but for holiday, which is no quantity. A week whose
    scaled driver is -1 or less has no log and no prediction.
    """
    d, drivers, base = mix.lasso_design(spark, data_dir)
    d = d.withColumns({c: F.log1p(c) for c in drivers if c != "holiday"})
    intercept, beta, _ = mix.fit_lasso(d, drivers)
    out = job_dir(spark, "mix_loglog_model")
    write_parquet(_coefficients(spark, intercept, drivers, beta), f"{out}/coefficients")
    fitted = sum((F.col(c) * float(b) for c, b in zip(drivers, beta, strict=True)), F.lit(float(intercept)))
    write_parquet(d.select(*KEYS, "split", "units", F.expm1(fitted).alias("prediction")), f"{out}/predictions")
    base.unpersist()
    rows = spark.read.parquet(f"{out}/predictions").withColumn("split", F.explode(F.array("split", F.lit("all"))))
    write_parquet(evaluate.regression_metrics(rows.where("prediction is not null"), ["split"], "units", "prediction", len(drivers),
                                              F.col("split") == "test"), f"{out}/metrics")
    return spark.read.parquet(f"{out}/coefficients")


def channel_returns(contributions: DataFrame, spend: DataFrame, pairs: Sequence[tuple[str, str | None]]) -> DataFrame:
    """Units, revenue and spend of each channel by month, quarter, year and overall, with the return on spend.

    ``contributions`` holds rows of (week_start, term, units, revenue); only a channel's saturated adstock counts.
    """
    term = F.element_at(F.create_map(*[F.lit(x) for c, _ in pairs for x in (f"S_{c}_2_adstock", c)]), F.col("term"))
    zero = F.lit(0.0)
    earned = (contributions.withColumn("channel", term).where("channel is not null").groupBy("week_start", "channel")
              .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")).withColumn("spend", zero))
    costs = [F.struct(F.lit(c).alias("channel"), (F.col(f"`{col}`") if col else zero).cast("double").alias("spend")) for c, col in pairs]
    spent = spend.select("week_start", F.inline(F.array(*costs))).groupBy("week_start", "channel").agg(F.sum("spend").alias("spend"))
    spent = spent.select("week_start", "channel", zero.alias("units"), zero.alias("revenue"), "spend")
    sums = [F.coalesce(F.sum(c), zero).alias(c) for c in ("units", "revenue", "spend")]
    found = (earned.unionByName(spent).select(attribution.spend_levels(), "channel", "units", "revenue", "spend")
             .groupBy("lp.level", "lp.period", "channel").agg(*sums))
    period = Window.partitionBy("level", "period")
    share = lambda c: safe_div(F.col(c), F.sum(c).over(period))
    return found.select("level", "period", "channel", "units", "revenue", "spend", safe_div("revenue", "spend").alias("roi"),
                        safe_div(share("revenue"), share("spend")).alias("efficiency"))


def lasso_attribution_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits the lasso, splits its predictions among the drivers, and returns each channel's return on spend.

    Writes the coefficients, the contributions by market-week and term and their sums by week, quarter and
    year, the returns, and the response curves. A stage that fails stops the job.
    """
    out = out_dir or job_dir(spark, "lasso_attribution")
    d, drivers, base = mix.lasso_design(spark, data_dir)
    intercept, beta, _ = mix.fit_lasso(d, drivers)
    write_parquet(_coefficients(spark, intercept, drivers, beta), f"{out}/coefficients")
    coefs = attr.Coefficients(float(intercept), dict(zip(drivers, map(float, beta), strict=True)))
    panel = panel_by_week(spark, data_dir)
    split = attr.base_impact(d.select(*KEYS, *drivers), coefs, KEYS, BASE)
    write_parquet(attr.with_revenue(split, attribution.panel_prices(panel), KEYS), f"{out}/contributions")
    base.unpersist()
    rows = spark.read.parquet(f"{out}/contributions")
    spend = read_table(spark, data_dir, "mix_spend")
    pairs = attribution.match_channels(CHANNELS, attribution.spend_columns(spend))
    write_parquet(attribution.rollup_contributions(rows), f"{out}/rollup")
    write_parquet(attribution.curves_table(rows, spend, pairs, coefs, panel), f"{out}/response_curves")
    write_parquet(channel_returns(rows, spend, pairs), f"{out}/returns")
    return spark.read.parquet(f"{out}/returns")
