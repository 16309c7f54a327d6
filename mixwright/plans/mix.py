"""Marketing-mix features, transformation searches, encoders and models.

Series work (fills, adstocks, lags, smoothing) shuffles the panel once by market; each
market's series has one row per week, so per-market arrays are bounded by the calendar.
Model fits aggregate p x p moments in Spark and solve the small system with NumPy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixwright.functions.columns import finite_or_null, safe_corr
from mixwright.operators import attribution as attr
from mixwright.operators import features as fe
from mixwright.operators import linear
from mixwright.operators import profile as prof
from mixwright.operators import series
from mixwright.plans.panel import (
    BASE_VARS,
    CHANNELS,
    panel_sql_ctes,
    KEYS,
    SCALED_DRIVERS,
    _fmt,
    feature_names,
    mix_features,
    one_row_per_key,
    panel_by_week,
    panel_rows,
    seasonal_index,
    with_seasonal_index,
    with_split,
)
from mixwright.session import job_dir
from mixwright.sources.tables import read_table, write_parquet

TARGET = "units"


# ----------------------------------------------------------------------------- features job

def features_long(wide: DataFrame, channels: Sequence[str], half_lives: Sequence[float], lags: Sequence[int]) -> DataFrame:
    names = [n for n, _, _ in feature_names(channels, half_lives, lags)]
    arr = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names])
    return wide.select(*KEYS, F.inline(arr))


def mix_features_job(spark: SparkSession, data_dir: str, half_lives: Sequence[float] = (1, 2),
                     lags: Sequence[int] = (1,), beta: float = 0.01, out_dir: str | None = None) -> DataFrame:
    """Fill, adstock, saturate and lag each channel per market; writes the long feature
    table and the table of transformations with their parameters."""
    out = out_dir or job_dir(spark, "mix_features_job")
    wide = mix_features(panel_by_week(spark, data_dir), CHANNELS, half_lives, lags, beta)
    long = features_long(wide, CHANNELS, half_lives, lags)
    write_parquet(long, f"{out}/features")
    # Per-market parameters: the saturation alpha is the market's rounded P90 adstock.
    feats = spark.read.parquet(f"{out}/features")
    sat = [(f"S_{c}_{_fmt(h)}_adstock", f"{c}_{_fmt(h)}_adstock") for c in CHANNELS for h in half_lives]
    alphas = (feats.where(F.col("feature").isin([a for _, a in sat]))
              .groupBy("market_id", "feature").agg(F.bround(F.percentile("value", 0.9), 2).alias("alpha")))
    rename = F.create_map(*[x for s, a in sat for x in (F.lit(a), F.lit(s))])
    sat_rows = alphas.select(F.element_at(rename, F.col("feature")).alias("column"), F.lit("saturation").alias("transformation"),
                             "market_id", F.format_string("alpha=%s;beta=%s", F.col("alpha"), F.lit(beta)).alias("parameter"))
    fixed = [(n, t, p) for n, t, p in feature_names(CHANNELS, half_lives, lags) if t != "saturation"]
    fixed_df = spark.createDataFrame(fixed, "column string, transformation string, parameter string") \
        .crossJoin(feats.select("market_id").distinct()).select("column", "transformation", "market_id", "parameter")
    write_parquet(fixed_df.unionByName(sat_rows), f"{out}/transformations")
    return feats


def seasonal_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly seasonal index of units: period mean over overall mean."""
    return seasonal_index(panel_rows(spark, data_dir))


def seasonal_decompose(spark: SparkSession, data_dir: str, period: int = 12) -> DataFrame:
    """Additive trend, seasonal and residual of each market's weekly units."""
    p = panel_by_week(spark, data_dir).select("market_id", "week_start", finite_or_null(TARGET).alias("units"))
    d = series.seasonal_decompose(p, ["market_id"], "week_start", "units", period)
    return d.select("market_id", "week_start", "units", "trend", "seasonal", "resid")


# ----------------------------------------------------------------------------- searches

def _channel_long(panel: DataFrame) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).cast("double").alias("x")) for c in CHANNELS])
    return panel.select(*KEYS, finite_or_null(TARGET).alias("y"), F.inline(arr))


def _adstock_candidates(spark: SparkSession, data_dir: str, half_lives: Sequence[float]) -> DataFrame:
    """(market, channel, week, y, x, a_<h>...) with unfilled adstocks per half-life."""
    long = _channel_long(panel_by_week(spark, data_dir))
    specs = [("x", h, f"a_{_fmt(h)}") for h in half_lives]
    return series.add_adstocks(long, ["market_id", "channel"], "week_start", specs, keep_null=True)


def adstock_search(spark: SparkSession, data_dir: str, half_lives: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Correlation of units with each channel and its adstocks per market; best marked."""
    d = _adstock_candidates(spark, data_dir, half_lives)
    cands = F.array(F.struct(F.lit(0).alias("half_life"), F.col("x").alias("v")),
                    *[F.struct(F.lit(int(h)).alias("half_life"), F.col(f"a_{_fmt(h)}").alias("v")) for h in half_lives])
    long = d.select("market_id", "channel", "y", F.inline(cands))
    corr = long.groupBy("market_id", "channel", "half_life").agg(safe_corr("v", "y").alias("corr"))
    return fe.mark_best(corr, ["market_id", "channel"], "corr", ["half_life"]).select(
        "market_id", "channel", "half_life", "corr", "best")


def saturation_search(spark: SparkSession, data_dir: str, half_lives: Sequence[int] = (1, 2),
                      betas: Sequence[float] = (0.001, 0.01, 0.1)) -> DataFrame:
    """Correlation of units with saturated adstocks over half-lives and curve shapes."""
    d = _adstock_candidates(spark, data_dir, half_lives)
    alpha = {h: F.bround(F.percentile(f"a_{_fmt(h)}", 0.9).over(Window.partitionBy("market_id", "channel")), 2)
             for h in half_lives}
    d = d.select("market_id", "channel", "y", *[F.col(f"a_{_fmt(h)}") for h in half_lives],
                 *[alpha[h].alias(f"al_{_fmt(h)}") for h in half_lives])
    cands = F.array(*[F.struct(F.lit(int(h)).alias("half_life"), F.lit(float(b)).alias("beta"),
                               series.saturate(F.col(f"a_{_fmt(h)}"), F.col(f"al_{_fmt(h)}"), b).alias("v"))
                      for h in half_lives for b in betas])
    long = d.select("market_id", "channel", "y", F.inline(cands))
    corr = long.groupBy("market_id", "channel", "half_life", "beta").agg(safe_corr("v", "y").alias("corr"))
    return fe.mark_best(corr, ["market_id", "channel"], "corr", ["half_life", "beta"]).select(
        "market_id", "channel", "half_life", "beta", "corr", "best")


def lag_search(spark: SparkSession, data_dir: str, lags: Sequence[int] = (0, 1, 2, 3, 4)) -> DataFrame:
    """Correlation of units with zero-filled lags of each channel per market; best marked."""
    long = _channel_long(panel_by_week(spark, data_dir))
    keys = ["market_id", "channel"]
    lagged = long.select(*keys, "y", *[series.lag_zero_filled("x", n, keys, "week_start").alias(f"_l{n}") for n in lags])
    cands = F.array(*[F.struct(F.lit(n).alias("lag"), F.col(f"_l{n}").alias("v")) for n in lags])
    d = lagged.select(*keys, "y", F.inline(cands)).where(F.col("y").isNotNull())
    corr = d.groupBy(*keys, "lag").agg(safe_corr("v", "y").alias("corr"))
    return fe.mark_best(corr, keys, "corr", ["lag"]).select("market_id", "channel", "lag", "corr", "best")


def driver_target_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel, its adstocks and trailing sums beside units over time, with their
    per-market correlation to units."""
    d = _adstock_candidates(spark, data_dir, (1, 2))
    keys = ["market_id", "channel"]
    d = d.select("*", series.trailing_sum("x", 2, keys, "week_start").alias("s2"),
                 series.trailing_sum("x", 3, keys, "week_start").alias("s3"))
    var = F.array(F.struct(F.lit("raw").alias("variant"), F.col("x").alias("value")),
                  F.struct(F.lit("1_adstock").alias("variant"), F.col("a_1").alias("value")),
                  F.struct(F.lit("2_adstock").alias("variant"), F.col("a_2").alias("value")),
                  F.struct(F.lit("stock_2").alias("variant"), F.col("s2").alias("value")),
                  F.struct(F.lit("stock_3").alias("variant"), F.col("s3").alias("value")))
    long = d.select("market_id", "week_start", F.col("channel").alias("driver"), F.col("y").alias("units"),
                    F.inline(var))
    corr = series.windowed_corr(F.col("value"), F.col("units"), Window.partitionBy("market_id", "driver", "variant"))
    return long.select("market_id", "week_start", "driver", "variant", "value", "units", corr.alias("corr"))


# ----------------------------------------------------------------------------- encoders

def quantile_bins(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Five quantile bins of weekly units (right-closed, minimum in bin 0)."""
    p = panel_by_week(spark, data_dir).select(*KEYS, finite_or_null(TARGET).alias("units")).where("units is not null")
    edges = fe.quantile_edges(p, "units", bins)
    b = fe.bin_index("units", edges)
    lo, hi = fe.bin_bounds(b, edges)
    return p.select(*KEYS, "units", b.alias("bin"), lo.alias("lower"), hi.alias("upper"))


QUANTILE_BINS_SQL = "WITH " + panel_sql_ctes() + """, y AS (
  SELECT market_id, week_start, units FROM panel WHERE units IS NOT NULL AND NOT isnan(units) AND NOT isinf(units)
), e AS (
  SELECT quantile_cont(units, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM y
), b AS (
  SELECT y.*, CAST((units > q[2])::INT + (units > q[3])::INT + (units > q[4])::INT + (units > q[5])::INT AS INTEGER)
         AS bin, q FROM y, e
)
SELECT market_id, week_start, units, bin, q[bin + 1] AS lower, q[bin + 2] AS upper FROM b
"""


def _split_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(panel_by_week(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers scaled by training-week min and max, applied to all weeks (no clipping)."""
    p = _split_panel(spark, data_dir)
    stats = fe.minmax_stats(p.where(F.col("split") == "train"), SCALED_DRIVERS)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), fe.minmax_expr(c, *stats[c]).alias("value"))
                    for c in SCALED_DRIVERS])
    return p.select(*KEYS, F.inline(arr))


MINMAX_SCALE_SQL = "WITH " + panel_sql_ctes() + """, l AS (
  SELECT market_id, week_start, split, column_name,
         CASE WHEN isnan(x) OR isinf(x) THEN NULL ELSE x END AS x
  FROM split_panel UNPIVOT INCLUDE NULLS (x FOR column_name IN
    (tv, radio, digital, social, print, search, avg_price, competitor_price, acv_distribution))
), s AS (
  SELECT column_name, min(x) AS lo, max(x) AS hi FROM l WHERE split = 'train' GROUP BY column_name
)
SELECT market_id, week_start, l.column_name,
       CASE WHEN x IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS value
FROM l JOIN s USING (column_name)
"""


def one_hot_encode(spark: SparkSession, data_dir: str, drop: str | None = None) -> DataFrame:
    """One 0/1 column per region, all zeros for a missing region."""
    p = panel_by_week(spark, data_dir)
    levels = sorted(r[0] for r in p.select("region").where("region is not null").distinct().collect())
    return p.select(*KEYS, *fe.one_hot("region", levels, "region", drop))


def target_encode(spark: SparkSession, data_dir: str, m: float = 10.0) -> DataFrame:
    """Each market replaced by its smoothed training mean of weekly units."""
    p = _split_panel(spark, data_dir)
    y = finite_or_null(TARGET)
    train = p.where((F.col("split") == "train") & y.isNotNull())
    prior = train.agg(F.avg(y).alias("prior"))
    per = train.groupBy("market_id").agg(F.sum(y).alias("s"), F.count("*").alias("n"))
    j = p.select(*KEYS).join(per, "market_id", "left").crossJoin(F.broadcast(prior))
    enc = F.coalesce((F.col("s") + m * F.col("prior")) / (F.col("n") + m), F.col("prior"))
    return j.select(*KEYS, enc.alias("encoded"))


TARGET_ENCODE_SQL = "WITH " + panel_sql_ctes() + """, t AS (
  SELECT market_id, units AS y FROM split_panel
  WHERE split = 'train' AND units IS NOT NULL AND NOT isnan(units) AND NOT isinf(units)
), prior AS (SELECT avg(y) AS prior FROM t),
per AS (SELECT market_id, sum(y) AS s, count(*) AS n FROM t GROUP BY market_id)
SELECT market_id, week_start, coalesce((s + 10 * prior) / (n + 10), prior) AS encoded
FROM panel LEFT JOIN per USING (market_id) CROSS JOIN prior
"""

ONE_HOT_ENCODE_SQL = "WITH " + panel_sql_ctes() + """
SELECT market_id, week_start,
       coalesce(CAST(region = 'Central' AS INTEGER), 0) AS region_central,
       coalesce(CAST(region = 'East' AS INTEGER), 0) AS region_east,
       coalesce(CAST(region = 'North' AS INTEGER), 0) AS region_north,
       coalesce(CAST(region = 'South' AS INTEGER), 0) AS region_south,
       coalesce(CAST(region = 'West' AS INTEGER), 0) AS region_west
FROM panel
"""


def level_encode(spark: SparkSession, data_dir: str, min_share: float = 0.05, dominant_share: float = 0.5) -> DataFrame:
    """Per level of the cleaned search platform: share, grouped level (levels rarer than
    ``min_share`` become 'other'), integer label by descending frequency, and whether the
    level dominates (share above ``dominant_share``)."""
    s = read_table(spark, data_dir, "search_volume")
    lvl = F.lower(F.trim(F.col("platform")))
    counts = s.select(F.when(lvl != "", lvl).alias("level")).groupBy("level").agg(F.count("*").alias("n"))
    tot = counts.agg(F.sum("n").alias("_t"))
    c = counts.crossJoin(F.broadcast(tot)).withColumn("share", F.col("n") / F.col("_t"))
    c = c.withColumn("grouped_level", F.when((F.col("share") < min_share) | F.col("level").isNull(), "other")
                     .otherwise(F.col("level")))
    g = c.groupBy("grouped_level").agg(F.sum("n").alias("_gn"))
    # One row per grouped level: the label window runs over a handful of rows.
    g = g.withColumn("label", F.dense_rank().over(Window.orderBy(F.col("_gn").desc(), "grouped_level")) - 1)
    out = c.join(g, "grouped_level").select(
        F.lit("platform").alias("column_name"), "level", "n", "share", "grouped_level", F.col("label").cast("int"),
        (F.col("share") > dominant_share).alias("dominant"))
    return out


def impute_statistic(spark: SparkSession, data_dir: str, strategy: str = "mean") -> DataFrame:
    """Missing driver values filled with the training mean, median or mode."""
    cols = list(CHANNELS) + ["avg_price", "competitor_price"]
    p = _split_panel(spark, data_dir)
    stats = fe.impute_values(p.where(F.col("split") == "train"), cols, strategy)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"),
                             F.coalesce(finite_or_null(c), F.lit(stats[c]).cast("double")).alias("value")) for c in cols])
    return p.select(*KEYS, F.inline(arr))


IMPUTE_STATISTIC_SQL = "WITH " + panel_sql_ctes() + """, l AS (
  SELECT market_id, week_start, split, column_name,
         CASE WHEN isnan(x) OR isinf(x) THEN NULL ELSE x END AS x
  FROM split_panel UNPIVOT INCLUDE NULLS (x FOR column_name IN
    (tv, radio, digital, social, print, search, avg_price, competitor_price))
), s AS (
  SELECT column_name, avg(x) AS m FROM l WHERE split = 'train' GROUP BY column_name
)
SELECT market_id, week_start, l.column_name, coalesce(x, m) AS value FROM l JOIN s USING (column_name)
"""


def woe_binning(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Quantile bins of price and distribution replaced by their weight of evidence for
    out-of-stock weeks; missing values form bin -1."""
    p = read_table(spark, data_dir, "mix_panel")
    parts = []
    for feat in ("avg_price", "acv_distribution"):
        x = finite_or_null(feat)
        edges = fe.quantile_edges(p.where(x.isNotNull()), x, bins)
        parts.append(p.select(*KEYS, "oos_flag", F.lit(feat).alias("feature"),
                              F.coalesce(fe.bin_index(x, edges), F.lit(-1)).alias("bin")))
    d = parts[0].unionByName(parts[1])
    counts = d.groupBy("feature", "bin").agg(F.count_if(F.col("oos_flag") == 0).alias("n0"),
                                             F.count_if(F.col("oos_flag") == 1).alias("n1"))
    tot = p.agg(F.count_if(F.col("oos_flag") == 0).alias("_t0"), F.count_if(F.col("oos_flag") == 1).alias("_t1"))
    woe = F.when((F.col("bin") >= 0) & (F.col("n0") > 0) & (F.col("n1") > 0),
                 F.log((F.col("n0") / F.col("_t0")) / (F.col("n1") / F.col("_t1"))))
    w = counts.crossJoin(F.broadcast(tot)).select("feature", "bin", woe.alias("woe"))
    rows = d.groupBy(*KEYS, "feature", "bin").agg(F.count("*").alias("n"))
    return rows.join(w, ["feature", "bin"]).select(*KEYS, "feature", "bin", "n", "woe")


# ----------------------------------------------------------------------------- collinearity and selection

VIF_DRIVERS = (*CHANNELS, "avg_price", "competitor_price", "acv_distribution", "holiday")


def _vif_moments(spark: SparkSession, data_dir: str) -> linear.Moments:
    p = read_table(spark, data_dir, "mix_panel")
    d = linear.complete_rows(p, VIF_DRIVERS)
    return linear.moments(d.withColumn("_one", F.lit(0.0)), "_one", list(VIF_DRIVERS))


def vif_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of each driver against the others."""
    m = _vif_moments(spark, data_dir)
    v = linear.vif_from_cov(m.cov_xx)
    rows = [(c, None if not np.isfinite(x) else float(x)) for c, x in zip(VIF_DRIVERS, v)]
    return spark.createDataFrame(rows, "column_name string, vif double")


def vif_prune(spark: SparkSession, data_dir: str, limit: float = 15.0) -> DataFrame:
    """Drop the highest-VIF driver until all are at most ``limit``. The covariance
    matrix is aggregated once; each round only inverts a sub-matrix."""
    m = _vif_moments(spark, data_dir)
    names = list(VIF_DRIVERS)
    keep = list(range(len(names)))
    dropped: list[tuple[int, float | None]] = []
    while len(keep) > 1:
        v = linear.vif_from_cov(m.cov_xx[np.ix_(keep, keep)])
        score = np.where(np.isfinite(v), v, np.inf)
        if np.max(score) <= limit:
            break
        mx = np.max(score)
        pos = max(i for i, s in enumerate(score) if s == mx)
        dropped.append((keep[pos], None if not np.isfinite(v[pos]) else float(v[pos])))
        keep.pop(pos)
    final = linear.vif_from_cov(m.cov_xx[np.ix_(keep, keep)]) if len(keep) > 1 else np.ones(len(keep))
    rows = []
    for order, (i, val) in enumerate(dropped, start=1):
        rows.append((names[i], "dropped", order, val))
    for pos, i in enumerate(keep):
        rows.append((names[i], "kept", None, None if not np.isfinite(final[pos]) else float(final[pos])))
    rows.sort(key=lambda r: names.index(r[0]))
    return spark.createDataFrame(rows, "column_name string, status string, drop_order int, vif double")


def feature_select(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k drivers most correlated (in absolute value) with units."""
    p = read_table(spark, data_dir, "mix_panel")
    scores = prof.feature_scores(p, prof.numeric_columns(p, exclude=[TARGET]), TARGET)
    # One row per driver: the ranking window runs over a handful of rows.
    rank = F.row_number().over(Window.orderBy(F.abs("corr").desc_nulls_last(), "column_name"))
    return scores.select("column_name", rank.alias("rank"), "corr").where(F.col("rank") <= k)


# ----------------------------------------------------------------------------- stock-out model

LOGIT_FEATURES = ("acv_distribution", "avg_price", "competitor_price", "holiday", "tv", "digital")


def _logit_fit(spark: SparkSession, data_dir: str) -> linear.LogitFit:
    p = _split_panel(spark, data_dir)
    return linear.logit(p.where(F.col("split") == "train"), "oos_flag", LOGIT_FEATURES)


def stockout_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of stock-out weeks with standard errors, z and p-values;
    saves the model."""
    fit = _logit_fit(spark, data_dir)
    table = linear.logit_table(spark, fit, ["intercept", *LOGIT_FEATURES])
    out = job_dir(spark, "stockout_logit_fit")
    write_parquet(table, f"{out}/model")
    return spark.read.parquet(f"{out}/model")


def stockout_scoring(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Stock-out probability and label (strictly above the threshold) for every market-week."""
    fit = _logit_fit(spark, data_dir)
    p = _split_panel(spark, data_dir)
    eta = F.lit(float(fit.beta[0]))
    for j, c in enumerate(LOGIT_FEATURES):
        eta = eta + F.lit(float(fit.beta[j + 1])) * finite_or_null(c)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return p.select(*KEYS, "split", "oos_flag", prob.alias("prob"),
                    F.when(prob.isNotNull(), (prob > threshold).cast("int")).alias("predicted"))


# ----------------------------------------------------------------------------- lasso and Bayesian models

LASSO_EXTRA = ("avg_price", "competitor_price", "acv_distribution", "holiday")


def lasso_design(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], DataFrame]:
    """Wide rows (market, week, split, y, scaled drivers...) for the lasso, with the
    training min and max of each driver applied to all rows. Also returns the persisted
    frame they derive from; the caller unpersists it when done."""
    panel = panel_by_week(spark, data_dir)
    wide = mix_features(panel, CHANNELS, (1, 2), (1,), 0.01)
    drivers = [f"S_{c}_2_adstock" for c in CHANNELS] + list(LASSO_EXTRA)
    d = with_split(wide.select(*KEYS, finite_or_null(TARGET).alias("units"),
                               *[F.coalesce(finite_or_null(c), F.lit(0.0)).alias(c) for c in drivers]))
    # Kept in memory for the statistics pass and the fitting passes that follow; the
    # rows are one per market-week, bounded by markets times weeks.
    base = d.persist()
    stats = fe.minmax_stats(base.where(F.col("split") == "train"), drivers)
    d = base.select(*KEYS, "split", F.log1p("units").alias("y"), "units",
                 *[F.coalesce(fe.minmax_expr(c, *stats[c]), F.lit(0.0)).alias(c) for c in drivers])
    return d, drivers, base


def contiguous_folds(df: DataFrame, k: int, order: Sequence[str]) -> DataFrame:
    """Assign ``fold`` 0..k-1 in contiguous blocks of rows ordered by ``order`` (sizes
    differ by at most one, larger blocks first). Positions come from per-week counts
    (a small table) plus a rank within the week, so no global sort runs in one task."""
    first = order[0]
    counts = df.groupBy(first).agg(F.count("*").alias("_c"))
    offs = counts.select(first, (F.sum("_c").over(Window.orderBy(first)) - F.col("_c")).alias("_off"),
                         F.sum("_c").over(Window.partitionBy()).alias("_n"))
    within = F.row_number().over(Window.partitionBy(first).orderBy(*order[1:])) - 1
    d = df.join(F.broadcast(offs), first).withColumn("_pos", F.col("_off") + within)
    n = F.col("_n")
    base, extra = F.floor(n / k), n % k
    big = extra * (base + 1)
    fold = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (base + 1))) \
        .otherwise(extra + F.floor((F.col("_pos") - big) / base))
    return d.withColumn("fold", fold.cast("int")).drop("_off", "_n", "_pos")


def _lasso(spark: SparkSession, data_dir: str):
    d, drivers, base = lasso_design(spark, data_dir)
    return d, drivers, *fit_lasso(d, drivers), base


def fit_lasso(d: DataFrame, drivers: Sequence[str]) -> tuple[float, np.ndarray, linear.RawMoments]:
    """Intercept, coefficients and moments of the lasso on the training rows of ``d``."""
    train = d.where((F.col("split") == "train") & F.col("y").isNotNull())
    folded = contiguous_folds(train, 5, ["week_start", "market_id"])
    folds = linear.raw_moments_by(folded, "fold", "y", drivers)
    alpha, _, _ = linear.lasso_path_cv(folds)
    total = None
    for m in folds.values():
        total = m if total is None else total + m
    g, c, mx, my = total.centred()
    beta = linear.lasso_cd(g, c, alpha)
    return my - float(mx @ beta), beta, total


def mix_lasso_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso of log units on scaled drivers with the penalty chosen by 5-fold CV; writes
    the coefficients and train and test predictions."""
    d, drivers, b0, beta, _, base = _lasso(spark, data_dir)
    coefs = spark.createDataFrame([("global_intercept", float(b0))] + [(t, float(b)) for t, b in zip(drivers, beta)],
                                  "term string, beta double")
    out = job_dir(spark, "mix_lasso_model")
    write_parquet(coefs, f"{out}/coefficients")
    pred = F.lit(b0)
    for t, b in zip(drivers, beta):
        pred = pred + F.lit(float(b)) * F.col(t)
    write_parquet(d.select(*KEYS, "split", "units", F.expm1(pred).alias("prediction")), f"{out}/predictions")
    base.unpersist()
    return spark.read.parquet(f"{out}/coefficients")


CHANNEL_TERMS = tuple(f"S_{c}_2_adstock" for c in CHANNELS)


def bayes_posterior(xtx: np.ndarray, xty: np.ndarray, prior_mean: np.ndarray, prior_sd: np.ndarray,
                    s2: float) -> tuple[np.ndarray, np.ndarray]:
    """Gaussian posterior with known noise variance: V = (X'X/s2 + D^-1)^-1,
    mean = V (X'y/s2 + D^-1 m)."""
    dinv = np.diag(1.0 / prior_sd ** 2)
    v = np.linalg.inv(xtx / s2 + dinv)
    mean = v @ (xty / s2 + dinv @ prior_mean)
    return mean, np.sqrt(np.diag(v))


def _uncentred(m: linear.RawMoments) -> tuple[np.ndarray, np.ndarray]:
    p = len(m.sx)
    xtx = np.empty((p + 1, p + 1))
    xtx[0, 0] = m.n
    xtx[0, 1:] = xtx[1:, 0] = m.sx
    xtx[1:, 1:] = m.sxx
    return xtx, np.concatenate([[m.sy], m.sxy])


def mix_bayesian_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior mean and sd per term with Gaussian priors centred on the lasso
    coefficients (sd 1 for media terms, 5 otherwise)."""
    d, drivers, b0, beta, total, base = _lasso(spark, data_dir)
    prior = np.concatenate([[b0], beta])
    sd = np.array([5.0] + [1.0 if t in CHANNEL_TERMS else 5.0 for t in drivers])
    xtx, xty = _uncentred(total)
    s2 = total.sse(b0, beta) / total.n
    mean, psd = bayes_posterior(xtx, xty, prior, sd, s2)
    base.unpersist()
    terms = ["global_intercept", *drivers]
    out = job_dir(spark, "mix_bayesian_model")
    table = spark.createDataFrame([(t, float(a), float(b)) for t, a, b in zip(terms, mean, psd)],
                                  "term string, post_mean double, post_sd double")
    write_parquet(table, f"{out}/posterior")
    return spark.read.parquet(f"{out}/posterior")


def mix_bayesian_refresh(spark: SparkSession, data_dir: str, cut: str = "2019-01-07") -> DataFrame:
    """Refit on weeks from ``cut`` onwards with the imported coefficients (fixed beta plus
    the average per-market beta) as prior means, prior sd 5."""
    coefs = attr.Coefficients.from_frame(attr.parse_coefficient_labels(read_table(spark, data_dir, "prior_coefficients")))
    panel = panel_by_week(spark, data_dir)
    wide = mix_features(panel, CHANNELS, (1, 2), (1,), 0.01)
    terms = [t for t in coefs.fixed if t in wide.columns]
    d = wide.where(F.col("week_start") >= F.lit(dt.date.fromisoformat(cut)))
    d = d.select(F.log1p(finite_or_null(TARGET)).alias("y"),
                 *[F.coalesce(finite_or_null(t), F.lit(0.0)).alias(t) for t in terms]).cache()
    stats = fe.minmax_stats(d, terms)
    d2 = d.where(F.col("y").isNotNull()).select(
        "y", *[F.coalesce(fe.minmax_expr(t, *stats[t]), F.lit(0.0)).alias(t) for t in terms])
    mom = linear.raw_moments_by(d2, None, "y", terms)[None]
    d.unpersist()
    average = coefs.average_effects()
    prior = np.array([coefs.intercept + average.get(attr.GROUP_INTERCEPT, 0.0)]
                     + [coefs.fixed[t] + average.get(t, 0.0) for t in terms])
    xtx, xty = _uncentred(mom)
    s2 = mom.sse(float(prior[0]), prior[1:]) / mom.n
    mean, psd = bayes_posterior(xtx, xty, prior, np.full(len(prior), 5.0), s2)
    names = ["global_intercept", *terms]
    return spark.createDataFrame([(t, float(a), float(b), float(c)) for t, a, b, c in zip(names, prior, mean, psd)],
                                 "term string, prior_mean double, post_mean double, post_sd double")


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row lasso explanation: beta_j (x_j - training mean_j), with each term's mean
    absolute value over all rows."""
    d, drivers, b0, beta, total, base = _lasso(spark, data_dir)
    means = total.sx / total.n
    arr = F.array(*[F.struct(F.lit(t).alias("term"), (F.lit(float(b)) * (F.col(t) - F.lit(float(mu)))).alias("shap"))
                    for t, b, mu in zip(drivers, beta, means)])
    long = d.where(F.col("y").isNotNull()).select(*KEYS, F.inline(arr))
    mean_abs = long.groupBy("term").agg(F.avg(F.abs("shap")).alias("mean_abs"))
    return long.join(F.broadcast(mean_abs), "term").select(*KEYS, "term", "shap", "mean_abs")


# ----------------------------------------------------------------------------- forecasting

ALPHAS = (0.1, 0.3, 0.5, 0.7, 0.9)


def ses_state(arr, alpha: float):
    """Fold simple exponential smoothing over an array: struct(level, sse), level
    starting at the first value, sse over one-step errors from the second value on."""
    init = F.struct(F.element_at(arr, 1).alias("l"), F.lit(0.0).alias("sse"))
    rest = F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))

    def step(acc, y):
        e = y - acc["l"]
        return F.struct((F.lit(alpha) * y + F.lit(1 - alpha) * acc["l"]).alias("l"), (acc["sse"] + e * e).alias("sse"))

    return F.aggregate(rest, init, step)


def _best_ses(arr):
    """struct(alpha, level) of the alpha with the least sse (ties to the smaller)."""
    fits = F.array(*[F.struct(ses_state(arr, a)["sse"].alias("sse"), F.lit(a).alias("alpha"),
                              ses_state(arr, a)["l"].alias("l")) for a in ALPHAS])
    return F.array_min(fits)


def _market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel_by_week(spark, data_dir).select("market_id", "week_start", finite_or_null(TARGET).alias("y")) \
        .where("y is not null")
    g = p.groupBy("market_id").agg(F.array_sort(F.collect_list(F.struct("week_start", "y"))).alias("_r"))
    return g.select("market_id", F.transform("_r", lambda r: r["y"]).alias("ys"),
                    F.element_at("_r", -1)["week_start"].alias("last_week"))


def forecast_smoothing(spark: SparkSession, data_dir: str, horizons: int = 4) -> DataFrame:
    """Four-week-ahead simple exponential smoothing per market with the best level."""
    s = _market_series(spark, data_dir).where(F.size("ys") >= 2)
    s = s.select("market_id", "last_week", _best_ses(F.col("ys")).alias("fit"))
    hz = F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon")
    d = s.select("market_id", "last_week", "fit", hz)
    return d.select("market_id", "horizon", F.date_add("last_week", F.col("horizon") * 7).alias("week_start"),
                    F.col("fit")["alpha"].alias("alpha"), F.col("fit")["l"].alias("forecast"))


def forecast_backtest(spark: SparkSession, data_dir: str, folds: int = 3, test_len: int = 13,
                      min_len: int = 41) -> DataFrame:
    """Rolling-origin back-test of smoothing and naive forecasts per market; the model
    with the lower mean MAE over folds is marked best (ties to naive)."""
    s = _market_series(spark, data_dir).where(F.size("ys") >= min_len)
    rows = []
    for f in range(1, folds + 1):
        n = F.size("ys")
        start = n - test_len * (folds - f) - test_len  # 0-based first test index
        train = F.slice("ys", 1, start)
        test = F.slice("ys", start + 1, test_len)
        ses = _best_ses(train)["l"]
        naive = F.element_at(train, -1)
        for name, fc in (("ses", ses), ("naive", naive)):
            rows.append(F.struct(F.lit(name).alias("model"), F.lit(f).alias("fold"), test.alias("t"), fc.alias("fc")))
    d = s.select("market_id", F.inline(F.array(*rows)))
    err = F.transform("t", lambda y: y - F.col("fc"))
    d = d.select("market_id", "model", "fold", "t", err.alias("e"))
    mae = F.aggregate("e", F.lit(0.0), lambda a, e: a + F.abs(e)) / F.size("e")
    mse = F.aggregate("e", F.lit(0.0), lambda a, e: a + e * e) / F.size("e")
    pairs = F.filter(F.arrays_zip(F.col("t").alias("y"), F.col("e").alias("e")), lambda z: z["y"] != 0)
    mape = F.aggregate(pairs, F.lit(0.0), lambda a, z: a + F.abs(z["e"]) / F.abs(z["y"])) / F.size(pairs) * 100
    m = d.select("market_id", "model", "fold", mae.alias("mae"), F.sqrt(mse).alias("rmse"),
                 F.when(F.size(pairs) > 0, mape).alias("mape"))
    avg = F.avg("mae").over(Window.partitionBy("market_id", "model"))
    m = m.withColumn("_avg", avg)
    best = m.groupBy("market_id").agg(F.min_by("model", F.struct(F.col("_avg"), (F.col("model") != "naive"))).alias("_b"))
    return m.join(best, "market_id").select("market_id", "model", "fold", "mae", "rmse", "mape",
                                            (F.col("model") == F.col("_b")).alias("best"))


FORECAST_FEATURES = ("units_lag_1", "units_lag_52", *CHANNELS, "avg_price", "holiday")


def forecast_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled least-squares forecast of test weeks on lagged units and drivers."""
    p = _split_panel(spark, data_dir)
    w = Window.partitionBy("market_id").orderBy("week_start")
    y = finite_or_null(TARGET)
    d = p.select(*KEYS, "split", y.alias("units"), F.lag(y, 1).over(w).alias("units_lag_1"),
                 F.lag(y, 52).over(w).alias("units_lag_52"),
                 *[finite_or_null(c).alias(c) for c in (*CHANNELS, "avg_price")], F.col("holiday").cast("double"))
    fit = linear.ols(d.where(F.col("split") == "train"), "units", list(FORECAST_FEATURES))
    pred = F.lit(float(fit.beta[0]))
    for j, c in enumerate(FORECAST_FEATURES):
        pred = pred + F.lit(float(fit.beta[j + 1])) * F.col(c)
    test = linear.complete_rows(d.where(F.col("split") == "test"), FORECAST_FEATURES)
    return test.select(*KEYS, F.col("units").alias("actual"), pred.alias("forecast"))


# ----------------------------------------------------------------------------- report

def _fmt_value(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.format_string("%.17g", c))


def mix_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and categorical profiles, outlier weeks and target correlations of the
    panel (with seasonal index and trend), flattened to (section, grp, column, metric, value)."""
    rows = panel_rows(spark, data_dir)
    base = one_row_per_key(rows, KEYS)
    trend = base.select(*KEYS, F.row_number().over(Window.partitionBy("market_id").orderBy("week_start")).alias("trend"))
    d = with_seasonal_index(rows, seasonal_index(rows)).join(trend, list(KEYS), "left")
    out = job_dir(spark, "mix_exploration_report")
    num_cols = prof.numeric_columns(d)
    sections = {
        "numeric_profile": prof.numeric_profile(d, num_cols, "week_start", "region"),
        "categorical_profile": prof.categorical_profile(d, ["market_id", "region"], "week_start")
        .withColumn("grp", F.lit("all")),
        "outlier_dates": prof.outlier_rows(d, [c for c in num_cols if c not in ("holiday", "oos_flag", "trend")],
                                           list(KEYS), "region")
        .withColumn("column_name", F.concat_ws("|", "column_name", "market_id", F.date_format("week_start", "yyyy-MM-dd")))
        .drop("market_id", "week_start"),
        "target_correlation": prof.target_correlation(d, [c for c in num_cols if c != TARGET], TARGET, "region"),
    }
    parts = []
    for name, df in sections.items():
        write_parquet(df, f"{out}/{name}")
        t = spark.read.parquet(f"{out}/{name}")
        metrics = [c for c in t.columns if c not in ("grp", "column_name")]
        vals = []
        for c in metrics:
            dtype = t.schema[c].dataType.simpleString()
            if dtype in ("double", "float"):
                v = _fmt_value(F.col(c))
            elif dtype == "date":
                v = F.date_format(c, "yyyy-MM-dd")
            elif dtype.startswith("array"):
                v = F.array_join(c, ";")
            else:
                v = F.col(c).cast("string")
            vals.append(F.struct(F.lit(c).alias("metric"), v.alias("value")))
        parts.append(t.select(F.lit(name).alias("section"), "grp", "column_name", F.inline(F.array(*vals))))
    res = parts[0]
    for p_ in parts[1:]:
        res = res.unionByName(p_)
    return res


SEASONAL_INDEX_SQL = """
WITH d AS (SELECT DISTINCT * FROM mix_panel),
y AS (SELECT units AS y, week_start FROM d WHERE units IS NOT NULL AND NOT isnan(units) AND NOT isinf(units)),
m AS (SELECT avg(y) AS mu FROM y)
SELECT 'weekly' AS level, CAST(weekofyear(week_start) AS INTEGER) AS period, avg(y) / (SELECT mu FROM m) AS s_index
FROM y GROUP BY 2
UNION ALL
SELECT 'monthly', CAST(month(week_start) AS INTEGER), avg(y) / (SELECT mu FROM m) FROM y GROUP BY 2
"""

LAG_SEARCH_SQL = "WITH " + panel_sql_ctes() + """, l AS (
  SELECT market_id, week_start, CASE WHEN isnan(units) OR isinf(units) THEN NULL ELSE units END AS y, channel, x
  FROM panel UNPIVOT INCLUDE NULLS (x FOR channel IN (tv, radio, digital, social, print, search))
), g AS (
  SELECT market_id, channel, y, k.lag,
         coalesce(CASE WHEN k.lag = 0 THEN x
                       WHEN k.lag = 1 THEN lag(x, 1) OVER w WHEN k.lag = 2 THEN lag(x, 2) OVER w
                       WHEN k.lag = 3 THEN lag(x, 3) OVER w ELSE lag(x, 4) OVER w END, 0) AS v
  FROM l, (SELECT CAST(range AS INTEGER) AS lag FROM range(0, 5)) k
  WINDOW w AS (PARTITION BY market_id, channel, k.lag ORDER BY week_start)
), c AS (
  SELECT market_id, channel, lag,
         CASE WHEN covar_pop(v, y) / nullif(sqrt(var_pop(v) * var_pop(y)), 0) IS NULL THEN NULL
              ELSE greatest(-1.0, least(1.0, covar_pop(v, y) / nullif(sqrt(var_pop(v) * var_pop(y)), 0))) END AS corr
  FROM g WHERE y IS NOT NULL GROUP BY ALL
)
SELECT market_id, channel, lag, corr,
       corr IS NOT NULL AND row_number() OVER (PARTITION BY market_id, channel ORDER BY corr DESC NULLS LAST, lag) = 1
         AS best
FROM c
"""

SEASONAL_DECOMPOSE_SQL = "WITH " + panel_sql_ctes() + """, s AS (
  SELECT market_id, week_start, units FROM panel WHERE units IS NOT NULL AND NOT isnan(units) AND NOT isinf(units)
), p AS (
  SELECT *, row_number() OVER w - 1 AS pos, count(*) OVER (PARTITION BY market_id) AS n,
         (sum(units) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
          - 0.5 * (lag(units, 6) OVER w + lead(units, 6) OVER w)) / 12 AS ma
  FROM s WINDOW w AS (PARTITION BY market_id ORDER BY week_start)
), t AS (
  SELECT *, CASE WHEN n >= 24 AND pos >= 6 AND pos < n - 6 THEN ma END AS trend FROM p
), ph AS (
  SELECT market_id, pos % 12 AS phase, avg(units - trend) AS pavg FROM t GROUP BY ALL
), c AS (SELECT market_id, avg(pavg) AS center FROM ph GROUP BY market_id)
SELECT t.market_id, week_start, units, trend, CASE WHEN n >= 24 THEN pavg - center END AS seasonal,
       units - trend - CASE WHEN n >= 24 THEN pavg - center END AS resid
FROM t JOIN ph ON t.market_id = ph.market_id AND t.pos % 12 = ph.phase JOIN c ON c.market_id = t.market_id
"""


def _features_sql_ctes(half_lives: Sequence[int]) -> str:
    """SQL CTEs ``feat`` (market_id, week_start, channel, h, x, a, s, lag1) stating the
    features by definition: adstock as the sum over earlier rows of x r^(t-s)."""
    fills = ",\n    ".join(
        f"coalesce(first_value({c} IGNORE NULLS) OVER wf, last_value({c} IGNORE NULLS) OVER wb) AS {c}"
        for c in CHANNELS)
    hs = ", ".join(f"({int(h)})" for h in half_lives)
    return "WITH " + panel_sql_ctes() + f""", f AS (
  SELECT market_id, week_start, row_number() OVER (PARTITION BY market_id ORDER BY week_start) - 1 AS pos,
    {fills}
  FROM panel
  WINDOW wf AS (PARTITION BY market_id ORDER BY week_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
         wb AS (PARTITION BY market_id ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), l AS (
  SELECT * FROM f UNPIVOT INCLUDE NULLS (x FOR channel IN ({", ".join(CHANNELS)}))
), hl AS (SELECT * FROM (VALUES {hs}) v(h)
), ad AS (
  SELECT t.market_id, t.week_start, t.channel, hl.h, t.x,
         CASE WHEN t.x IS NULL THEN NULL ELSE sum(coalesce(s.x, 0) * power(0.5, (t.pos - s.pos) / hl.h)) END AS a
  FROM l t JOIN l s ON s.market_id = t.market_id AND s.channel = t.channel AND s.pos <= t.pos CROSS JOIN hl
  GROUP BY t.market_id, t.week_start, t.channel, hl.h, t.x
), al AS (
  SELECT market_id, channel, h, round_even(quantile_cont(a, 0.9), 2) AS alpha FROM ad GROUP BY ALL
), lg AS (
  SELECT market_id, week_start, channel,
         CASE WHEN x IS NULL THEN NULL
              ELSE coalesce(lag(x) OVER (PARTITION BY market_id, channel ORDER BY week_start), 0) END AS lag1
  FROM l
), feat AS (
  SELECT ad.market_id, ad.week_start, ad.channel, ad.h, ad.x, ad.a,
         al.alpha * (1 - exp(-0.01 * ad.a)) AS s, lg.lag1
  FROM ad JOIN al USING (market_id, channel, h) JOIN lg USING (market_id, week_start, channel)
)"""


MIX_FEATURES_JOB_SQL = _features_sql_ctes((1, 2)) + """
SELECT market_id, week_start, channel AS feature, x AS value FROM feat WHERE h = 1
UNION ALL SELECT market_id, week_start, channel || '_' || CAST(h AS VARCHAR) || '_adstock', a FROM feat
UNION ALL SELECT market_id, week_start, 'S_' || channel || '_' || CAST(h AS VARCHAR) || '_adstock', s FROM feat
UNION ALL SELECT market_id, week_start, channel || '_lag_1', lag1 FROM feat WHERE h = 1
"""


def _driver_terms_sql() -> str:
    """CTEs up to ``terms``: one row per (market-week, fixed term) with the row's slope
    ``b`` (fixed beta plus the market's slope) and driver value ``v``."""
    wide = []
    for c in CHANNELS:
        for h in (1, 2, 3):
            wide.append(f"max(CASE WHEN channel = '{c}' AND h = {h} THEN s END) AS S_{c}_{h}_adstock")
        wide.append(f"max(CASE WHEN channel = '{c}' AND h = 1 THEN lag1 END) AS {c}_lag_1")
    wide_sql = ",\n         ".join(wide)
    return _features_sql_ctes((1, 2, 3)) + f""", fw AS (
  SELECT market_id, week_start, {wide_sql}
  FROM feat GROUP BY market_id, week_start
), idx AS (
  SELECT CAST(weekofyear(week_start) AS INTEGER) AS wk,
         avg(units) / (SELECT avg(units) FROM (SELECT DISTINCT * FROM mix_panel)
                       WHERE units IS NOT NULL AND NOT isnan(units) AND NOT isinf(units)) AS s_index_weekly
  FROM (SELECT DISTINCT * FROM mix_panel) WHERE units IS NOT NULL AND NOT isnan(units) AND NOT isinf(units)
  GROUP BY 1
), drv AS (
  SELECT p.*, fw.* EXCLUDE (market_id, week_start), idx.s_index_weekly,
         row_number() OVER (PARTITION BY p.market_id ORDER BY p.week_start) AS trend
  FROM panel p JOIN fw USING (market_id, week_start) LEFT JOIN idx ON idx.wk = weekofyear(p.week_start)
), coef AS (
  SELECT CASE WHEN regexp_full_match(term_label, '(.*)_market_id\\[''(.*)''\\]')
              THEN regexp_extract(term_label, '^(.*)_market_id\\[''(.*)''\\]$', 1) ELSE term_label END AS term,
         CASE WHEN regexp_full_match(term_label, '(.*)_market_id\\[''(.*)''\\]')
              THEN regexp_extract(term_label, '^(.*)_market_id\\[''(.*)''\\]$', 2) END AS market,
         beta
  FROM prior_coefficients
), unscaled AS (
  SELECT market_id, week_start, term, CASE WHEN isnan(v) OR isinf(v) THEN NULL ELSE v END AS v
  FROM (SELECT market_id, week_start, CAST(COLUMNS(* EXCLUDE (market_id, week_start, region)) AS DOUBLE)
        FROM drv) UNPIVOT INCLUDE NULLS (v FOR term IN (COLUMNS(* EXCLUDE (market_id, week_start))))
), bounds AS (
  SELECT term, min(v) AS lo, max(v) AS hi FROM unscaled, cut WHERE week_start < cutoff GROUP BY term
), long AS (
  SELECT market_id, week_start, term,
         CASE WHEN v IS NULL OR term = 'holiday' THEN v WHEN hi = lo THEN 0 ELSE (v - lo) / (hi - lo) END AS v
  FROM unscaled LEFT JOIN bounds USING (term)
), terms AS (
  SELECT l.market_id, l.week_start, l.term, l.v,
         f.beta + coalesce((SELECT g.beta FROM coef g WHERE g.market = l.market_id AND g.term = l.term), 0) AS b
  FROM long l JOIN coef f ON f.term = l.term AND f.market IS NULL AND f.term <> 'global_intercept'
"""


def _coefficient_score_sql() -> str:
    return _driver_terms_sql() + """), eta AS (
  SELECT market_id, week_start,
         (SELECT beta FROM coef WHERE term = 'global_intercept' AND market IS NULL)
         + coalesce((SELECT g.beta FROM coef g WHERE g.term = 'intercept' AND g.market = t.market_id), 0)
         + sum(b * v) AS eta,
         count(*) FILTER (WHERE v IS NULL) AS missing
  FROM terms t GROUP BY market_id, week_start
)
SELECT market_id, week_start, CASE WHEN missing > 0 THEN NULL ELSE eta END AS eta,
       CASE WHEN missing > 0 THEN NULL ELSE exp(eta) END AS prediction
FROM eta
"""


def _base_impact_sql() -> str:
    order = " ".join(f"WHEN '{t}' THEN {i + 1}" for i, t in enumerate(BASE_VARS))
    return _driver_terms_sql() + f"""), t2 AS (
  SELECT t.*, b * v AS bx, CASE term {order} END AS base_ord FROM terms t
), r AS (
  SELECT market_id, week_start,
         (SELECT beta FROM coef WHERE term = 'global_intercept' AND market IS NULL) AS b0,
         coalesce((SELECT g.beta FROM coef g WHERE g.term = 'intercept' AND g.market = t2.market_id), 0) AS u,
         CASE WHEN count(*) FILTER (WHERE base_ord IS NOT NULL AND bx IS NULL) > 0 THEN NULL
              ELSE coalesce(sum(bx) FILTER (WHERE base_ord IS NOT NULL), 0) END AS sb,
         CASE WHEN count(*) FILTER (WHERE base_ord IS NULL AND bx IS NULL) > 0 THEN NULL
              ELSE coalesce(sum(bx) FILTER (WHERE base_ord IS NULL), 0) END AS sm
  FROM t2 GROUP BY market_id, week_start
), rr AS (
  SELECT *, b0 + sb AS bb, exp(b0 + sb + sm + u) AS prediction FROM r
), imp AS (
  SELECT t2.market_id, t2.week_start, t2.term, exp(bb + sm) - exp(bb + sm - bx) AS raw, bb, prediction
  FROM t2 JOIN rr USING (market_id, week_start) WHERE base_ord IS NULL
), ia AS (
  SELECT market_id, week_start,
         CASE WHEN count(raw) < count(*) THEN NULL ELSE sum(raw) END AS sr,
         CASE WHEN count(raw) < count(*) THEN NULL ELSE sum(abs(raw)) END AS sa
  FROM imp GROUP BY market_id, week_start
), base AS (
  SELECT market_id, week_start, term, bx,
         sum(bx) OVER w AS cs, count(*) FILTER (WHERE bx IS NULL) OVER w AS cn
  FROM t2 WHERE base_ord IS NOT NULL
  WINDOW w AS (PARTITION BY market_id, week_start ORDER BY base_ord ROWS UNBOUNDED PRECEDING)
)
SELECT market_id, week_start, 'global_intercept' AS term, 'base' AS kind, exp(b0) AS units, prediction FROM rr
UNION ALL
SELECT base.market_id, base.week_start, term, 'base',
       CASE WHEN cn > 0 THEN NULL ELSE exp(b0 + cs) - exp(b0 + cs - bx) END, prediction
FROM base JOIN rr USING (market_id, week_start)
UNION ALL
SELECT imp.market_id, imp.week_start, term, 'impact',
       CASE WHEN sa = 0 THEN raw ELSE raw + ((prediction - exp(bb)) - sr) * abs(raw) / sa END, prediction
FROM imp JOIN ia USING (market_id, week_start)
"""


def _baseline_ctes() -> str:
    return """), rl AS (
  SELECT parameters AS parameter, lower(trim(action)) AS a FROM baseline_rules
), st AS (
  SELECT term, avg(v) AS mean_v, quantile_cont(v, 0.5) AS median_v, min(v) AS min_v, max(v) AS max_v
  FROM long GROUP BY term
), md AS (
  SELECT term, v AS mode_v FROM (SELECT term, v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY term ORDER BY c DESC, v) = 1
), bl AS (
  SELECT rl.parameter,
         CASE WHEN a IN ('mean', 'median', 'mode', 'min', 'max') THEN a WHEN a = '' THEN 'zero'
              WHEN a = 'as is' THEN 'as is' ELSE 'number' END AS rule,
         CASE WHEN a = 'mean' THEN mean_v WHEN a = 'median' THEN median_v WHEN a = 'mode' THEN mode_v
              WHEN a = 'min' THEN min_v WHEN a = 'max' THEN max_v WHEN a = '' THEN 0.0 WHEN a = 'as is' THEN NULL
              ELSE CAST(a AS DOUBLE) END AS baseline
  FROM rl JOIN (SELECT DISTINCT term FROM long) t ON t.term = rl.parameter
  LEFT JOIN st ON st.term = rl.parameter LEFT JOIN md ON md.term = rl.parameter
"""


def baseline_values_sql() -> str:
    """Reference SQL for the baseline value of each driver with a rule."""
    return _driver_terms_sql() + _baseline_ctes() + """)
SELECT parameter, rule, baseline FROM bl
"""


def versus_baseline_sql() -> str:
    """Reference SQL for splitting the lift over the baseline scenario."""
    return _driver_terms_sql() + _baseline_ctes() + """), e AS (
  SELECT market_id, week_start,
         (SELECT beta FROM coef WHERE term = 'global_intercept' AND market IS NULL)
         + coalesce((SELECT g.beta FROM coef g WHERE g.term = 'intercept' AND g.market = t.market_id), 0)
         + CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN NULL ELSE sum(b * v) END AS eta
  FROM terms t GROUP BY market_id, week_start
), mv AS (
  SELECT t.market_id, t.week_start, t.term, t.b * (t.v - bl.baseline) AS d
  FROM terms t JOIN bl ON bl.parameter = t.term WHERE bl.rule <> 'as is'
), sh AS (
  SELECT market_id, week_start, CASE WHEN count(d) < count(*) THEN NULL ELSE sum(d) END AS shift
  FROM mv GROUP BY market_id, week_start
), rw AS (
  SELECT mv.market_id, mv.week_start, mv.term, exp(eta) AS prediction, exp(eta - shift) AS baseline_prediction,
         exp(eta) - exp(eta - d) AS raw
  FROM mv JOIN e USING (market_id, week_start) JOIN sh USING (market_id, week_start)
), ag AS (
  SELECT market_id, week_start, CASE WHEN count(raw) < count(*) THEN NULL ELSE sum(raw) END AS sr,
         CASE WHEN count(raw) < count(*) THEN NULL ELSE sum(abs(raw)) END AS sa
  FROM rw GROUP BY market_id, week_start
)
SELECT rw.market_id, rw.week_start, term,
       CASE WHEN sa = 0 THEN raw ELSE raw + ((prediction - baseline_prediction) - sr) * abs(raw) / sa END AS units,
       prediction, baseline_prediction
FROM rw JOIN ag USING (market_id, week_start)
"""


def coefficient_score_sql() -> str:
    """Reference SQL for the coefficient scoring of every market-week."""
    return _coefficient_score_sql()


def base_impact_sql() -> str:
    """Reference SQL for the base and impact split of each market-week's prediction."""
    return _base_impact_sql()


WOE_BINNING_SQL = """
WITH t AS (SELECT count_if(oos_flag = 0) AS t0, count_if(oos_flag = 1) AS t1 FROM mix_panel),
f AS (
  SELECT market_id, week_start, oos_flag, 'avg_price' AS feature,
         CASE WHEN isnan(avg_price) OR isinf(avg_price) THEN NULL ELSE avg_price END AS x FROM mix_panel
  UNION ALL
  SELECT market_id, week_start, oos_flag, 'acv_distribution',
         CASE WHEN isnan(acv_distribution) OR isinf(acv_distribution) THEN NULL ELSE acv_distribution END FROM mix_panel
), e AS (
  SELECT feature, quantile_cont(x, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM f WHERE x IS NOT NULL GROUP BY feature
), b AS (
  SELECT f.*, CAST(CASE WHEN x IS NULL THEN -1
                        ELSE (x > q[2])::INT + (x > q[3])::INT + (x > q[4])::INT + (x > q[5])::INT END AS INTEGER) AS bin
  FROM f JOIN e USING (feature)
), w AS (
  SELECT feature, bin, count_if(oos_flag = 0) AS n0, count_if(oos_flag = 1) AS n1 FROM b GROUP BY ALL
), ww AS (
  SELECT feature, bin, CASE WHEN bin >= 0 AND n0 > 0 AND n1 > 0 THEN ln((n0 / t0) / (n1 / t1)) END AS woe FROM w, t
)
SELECT market_id, week_start, feature, bin, count(*) AS n, woe
FROM b JOIN ww USING (feature, bin) GROUP BY market_id, week_start, feature, bin, woe
"""

FEATURE_SELECT_SQL = """
WITH l AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"CASE WHEN isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS x, "
    f"CASE WHEN isnan(units) OR isinf(units) THEN NULL ELSE units END AS y FROM mix_panel"
    for c in ("sales_dollars", "tv", "radio", "digital", "social", "print", "search", "avg_price", "competitor_price",
              "acv_distribution", "holiday", "oos_flag")) + """
), v AS (SELECT * FROM l WHERE x IS NOT NULL AND y IS NOT NULL
), c AS (
  SELECT column_name,
         CASE WHEN covar_pop(x, y) / nullif(sqrt(var_pop(x) * var_pop(y)), 0) IS NULL THEN NULL
              ELSE greatest(-1.0, least(1.0, covar_pop(x, y) / nullif(sqrt(var_pop(x) * var_pop(y)), 0))) END AS corr
  FROM v GROUP BY column_name
), r AS (
  SELECT column_name, CAST(row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, column_name) AS INTEGER) AS rank,
         corr FROM c
)
SELECT * FROM r WHERE rank <= 5
"""
