"""Preparing the marketing-mix panel for models: random splits and treatment of outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwright.functions.columns import finite_or_null
from mixwright.operators.quantiles import exact_quantiles
from mixwright.operators.tables import split_random
from mixwright.plans.panel import KEYS, SCALED_DRIVERS, panel_by_week, panel_sql_ctes, with_split
from mixwright.session import cut_lineage, job_dir
from mixwright.sources.tables import write_parquet


def panel_random_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Every market-week as a training or test row. The split depends on the keys and the seed alone."""
    return split_random(panel_by_week(spark, data_dir).select(*KEYS), test_size, seed, KEYS).select(*KEYS, "split")


def outlier_bounds(rows: DataFrame, width: float = 1.5) -> DataFrame:
    """``lower`` and ``upper`` per ``column_name``: so many interquartile ranges beyond the quartiles of ``value``."""
    quartiles = exact_quantiles(rows, "value", [0.25, 0.75], ["column_name"])
    ends = quartiles.groupBy("column_name").agg(F.min_by("value", "q").alias("q1"), F.max_by("value", "q").alias("q3"))
    reach = (F.col("q3") - F.col("q1")) * width
    return ends.select("column_name", (F.col("q1") - reach).alias("lower"), (F.col("q3") + reach).alias("upper"))


def driver_outlier_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers of all weeks with values capped at bounds learned on the training weeks.

    ``kept`` is false for all rows of a market-week that dropping rows with outliers would remove instead. The
    bounds are saved beside the job's other outputs.
    """
    panel = cut_lineage(with_split(panel_by_week(spark, data_dir)).select(*KEYS, "split", *[finite_or_null(c).alias(c) for c in SCALED_DRIVERS]))
    out = job_dir(spark, "driver_outlier_treatment")
    train = panel.where("split = 'train'").unpivot(list(KEYS), list(SCALED_DRIVERS), "column_name", "value")
    write_parquet(outlier_bounds(train), f"{out}/bounds")
    # One row of bounds for each of a fixed set of columns.
    bounds = {r["column_name"]: (r["lower"], r["upper"]) for r in spark.read.parquet(f"{out}/bounds").collect()}
    cells, beyond = [], F.lit(False)
    for c in SCALED_DRIVERS:
        lower, upper = (F.lit(b) for b in bounds.get(c, (None, None)))
        beyond = beyond | F.coalesce((F.col(c) < lower) | (F.col(c) > upper), F.lit(False))
        capped = F.when(F.col(c) < lower, lower).when(F.col(c) > upper, upper).otherwise(F.col(c))
        cells.append(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), capped.cast("double").alias("capped")))
    return panel.select(*KEYS, (~beyond).alias("kept"), F.inline(F.array(*cells))).select(*KEYS, "column_name", "value", "capped", "kept")


DRIVER_OUTLIER_TREATMENT_SQL = "WITH " + panel_sql_ctes() + """, l AS (
  SELECT market_id, week_start, split, column_name, CASE WHEN isnan(x) OR isinf(x) THEN NULL ELSE x END AS value
  FROM split_panel UNPIVOT INCLUDE NULLS (x FOR column_name IN
    (tv, radio, digital, social, print, search, avg_price, competitor_price, acv_distribution))
), q AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM l WHERE split = 'train' GROUP BY column_name
), b AS (
  SELECT l.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM l JOIN q USING (column_name)
)
SELECT market_id, week_start, column_name, value,
       CASE WHEN value IS NOT NULL THEN least(greatest(value, lo), hi) END AS capped,
       NOT bool_or(coalesce(value < lo OR value > hi, false)) OVER (PARTITION BY market_id, week_start) AS kept
FROM b
"""
