"""Model evaluation over stored predictions: error metrics, flags, indices, confusion
counts and ranking curves.

All metrics are aggregates with map-side combine. Shares and indices are computed from
small count tables, never from a window over all rows of a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixwright.functions.columns import safe_div
from mixwright.operators.quantiles import magnitude_bucket, quantile_columns


def _div0(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def regression_metrics(df: DataFrame, group: Sequence[str], actual: str = "actual", predicted: str = "predicted",
                       n_features: int = 10, no_adjusted: Column | None = None) -> DataFrame:
    """n, rmse, mape (%), wmape (%), r2 and adjusted r2 per group; rows with null
    actual are left out; MAPE skips zero actuals."""
    a, p = F.col(actual), F.col(predicted)
    e = p - a
    d = df.where(a.isNotNull())
    agg = d.groupBy(*group).agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.when(a != 0, F.abs(e) / F.abs(a))) * 100).alias("mape"),
        (safe_div(F.sum(F.abs(e)), F.sum(F.abs(a))) * 100).alias("wmape"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(a) * F.count("*")).alias("_sst"),
    )
    r2 = F.lit(1.0) - safe_div(F.col("_sse"), F.col("_sst"))
    out = agg.withColumn("r2", r2)
    n = F.col("n").cast("double")
    adj = F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * safe_div(n - 1, n - n_features - 1)
    if no_adjusted is not None:
        adj = F.when(~no_adjusted, adj)
    return out.withColumn("adj_r2", adj).drop("_sse", "_sst")


def residual_flag(actual: str, predicted: str, band: float) -> Column:
    """Whether a prediction lies ``over``, ``under`` or ``within`` a band around the actual value."""
    a, p = F.col(actual), F.col(predicted)
    return F.when(p > a * (1 + band), "over").when(p < a * (1 - band), "under").otherwise("within")


def residual_flags(df: DataFrame, keys: Sequence[str], group: Sequence[str], actual: str = "actual",
                   predicted: str = "predicted", band: float = 0.3, min_actual: float = 100.0) -> DataFrame:
    """Relative error and over/under/within flag per row with actual > ``min_actual``,
    plus the count of rows with the same flag in the group."""
    a, p = F.col(actual), F.col(predicted)
    d = df.where(a > min_actual).select(
        *keys, *[c for c in df.columns if c not in keys],
        ((p - a) / a).alias("rel_error"),
        residual_flag(actual, predicted, band).alias("flag"))
    counts = d.groupBy(*group, "flag").agg(F.count("*").alias("flag_count"))
    return d.join(counts, [*group, "flag"], "left")


def share_index(df: DataFrame, group: Sequence[str], cell: str, level: str) -> DataFrame:
    """round(100 x share of ``level`` within ``cell`` / share of ``level`` overall), per group.

    Null levels are a level of their own. Output: group, cell, level, n, index.
    """
    # Windows run over the small count table (one row per group, cell and level).
    counts = df.groupBy(*group, cell, level).agg(F.count("*").alias("n"))
    n_cell = F.sum("n").over(Window.partitionBy(*group, cell))
    n_level = F.sum("n").over(Window.partitionBy(*group, level))
    n_all = F.sum("n").over(Window.partitionBy(*group))
    share_cell = F.col("n") / n_cell
    share_all = n_level / n_all
    idx = F.round(F.lit(100.0) * share_cell / share_all).cast("bigint")
    j = counts
    return j.select(*group, cell, level, F.col("n").cast("bigint").alias("n"), idx.alias("index"))


def confusion_cell(label: Column, predicted: Column) -> Column:
    return (F.when((label == 1) & (predicted == 1), "TP").when((label == 0) & (predicted == 0), "TN")
            .when((label == 0) & (predicted == 1), "FP").otherwise("FN"))


def classification_metrics(df: DataFrame, group: Sequence[str], label: str, prob: str,
                           threshold: float = 0.5) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall, F1 (class 1, macro, weighted) and
    log loss per group; a zero denominator gives 0."""
    y = F.col(label)
    p = F.col(prob)
    yhat = (p > threshold).cast("int")
    agg = df.groupBy(*group).agg(
        F.count("*").alias("n"),
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        (-F.avg(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    )
    tp, tn, fp, fn, n = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn", "n"))
    prec1, rec1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    prec0, rec0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1 = _div0(2 * prec1 * rec1, prec1 + rec1)
    f0 = _div0(2 * prec0 * rec0, prec0 + rec0)
    return agg.select(
        *group,
        _div0(tp + tn, n).alias("accuracy"),
        ((rec1 + rec0) / 2).alias("balanced_accuracy"),
        prec1.alias("precision"), rec1.alias("recall"), f1.alias("f1"),
        ((f1 + f0) / 2).alias("f1_macro"),
        _div0(f1 * (tp + fn) + f0 * (tn + fp), n).alias("f1_weighted"),
        F.col("log_loss"),
    )


def ranking_curves(df: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """ROC and precision-recall points at every distinct score, with AUC (trapezoid from
    (0, 0)) and average precision per group.

    Rows are reduced to (group, score) counts with map-side combine. Cumulative counts
    in descending score order come in two levels: scores fall into monotone magnitude
    buckets, a small per-group table of bucket totals gives each bucket's offset, and a
    window inside each bucket adds the rest, so no task holds a whole group. The
    previous curve point is the cumulative count minus the row's own count, so the area
    terms need no second ordered pass.
    """
    g = list(group)
    y = F.col(label)
    counts = df.groupBy(*g, F.col(score).alias("threshold")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y != 1).alias("_neg"))
    counts = counts.withColumn("_b", magnitude_bucket(-F.col("threshold")))
    buckets = counts.groupBy(*g, "_b").agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn"))
    # Windows over the bucket table: a few thousand rows per group at most.
    wb = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    buckets = buckets.select(*g, "_b", F.coalesce(F.sum("_bp").over(wb), F.lit(0)).alias("_op"),
                             F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_on"),
                             F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"))
    w = Window.partitionBy(*g, "_b").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    c = counts.join(buckets, [*g, "_b"])
    c = c.select(*g, "threshold", "_pos", "_neg", "P", "N",
                 (F.col("_op") + F.sum("_pos").over(w)).alias("tp"), (F.col("_on") + F.sum("_neg").over(w)).alias("fp"))
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    tp0, fp0 = tp - F.col("_pos"), fp - F.col("_neg")
    tpr, fpr = safe_div(tp, F.col("P")), safe_div(fp, F.col("N"))
    tpr0, fpr0 = F.coalesce(safe_div(tp0, F.col("P")), F.lit(0.0)), F.coalesce(safe_div(fp0, F.col("N")), F.lit(0.0))
    prec = safe_div(tp, tp + fp)
    c = c.select(*g, "threshold", tpr.alias("tpr"), fpr.alias("fpr"), prec.alias("precision"), tpr.alias("recall"),
                 ((fpr - fpr0) * (tpr + tpr0) / 2).alias("_auc"), ((tpr - tpr0) * prec).alias("_ap"))
    areas = c.groupBy(*g).agg(F.sum("_auc").alias("auc"), F.sum("_ap").alias("ap"))
    return c.join(areas, g).select(*g, "threshold", "tpr", "fpr", "precision", "recall", "auc", "ap")


def error_summary(df: DataFrame, group: Sequence[str], actual: str = "actual",
                  predicted: str = "predicted") -> DataFrame:
    """mae, mse, rmse, median absolute error and r2 per group (non-null actuals)."""
    a, p = F.col(actual), F.col(predicted)
    e = p - a
    d = df.where(a.isNotNull())
    agg = d.groupBy(*group).agg(
        F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("_sse"), (F.var_pop(a) * F.count("*")).alias("_sst"))
    med = quantile_columns(d.select(*group, F.abs(e).alias("_ae")), "_ae", [0.5], ["median_ae"], group)
    agg = agg.join(med, list(group), "left")
    return agg.select(*group, "mae", "mse", F.sqrt("mse").alias("rmse"), "median_ae",
                      (F.lit(1.0) - safe_div(F.col("_sse"), F.col("_sst"))).alias("r2"))
