"""The marketing-mix panel: one row per market and week, with derived drivers.

``panel_rows`` removes repeated rows. ``panel_by_week`` additionally resolves a market-week
that occurs with conflicting values (for example one copy with a missing cell) to one
row: the row with the most filled cells, ties to the greatest row. Series operators
(adstock, lags, trend) need exactly one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from mixwright.functions.columns import finite_or_null, is_missing
from mixwright.operators import features as fe
from mixwright.operators import series
from mixwright.session import cut_lineage
from mixwright.sources.tables import read_table

KEYS = ("market_id", "week_start")
CHANNELS = ("tv", "radio", "digital", "social", "print", "search")
BASE_VARS = ("acv_distribution", "holiday", "s_index_weekly", "trend")
SCALED_DRIVERS = CHANNELS + ("avg_price", "competitor_price", "acv_distribution")
TEST_SHARE = 0.2


def panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """mix_panel with repeated rows counted once."""
    return read_table(spark, data_dir, "mix_panel").distinct()


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key: most non-missing cells first, then the greatest row."""
    others = [c for c in df.columns if c not in keys]
    filled = sum((F.when(is_missing(F.col(c), df.schema[c].dataType), 0).otherwise(1) for c in others),
                 F.lit(0))
    w = Window.partitionBy(*keys).orderBy(filled.desc(), *[F.col(c).desc_nulls_last() for c in others])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def panel_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per market-week. Hash-partitioning by market once lets this window and
    every later per-market window or aggregate run without another shuffle. The
    partition count is the session's shuffle parallelism and is kept as given: series
    work is compute-heavy per row, so it is spread over all task slots instead of being
    coalesced by input size."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    raw = read_table(spark, data_dir, "mix_panel").repartition(n, "market_id")
    return one_row_per_key(raw, KEYS)


def seasonal_index(panel: DataFrame, target: str = "units", time_col: str = "week_start") -> DataFrame:
    """(level, period, s_index): mean target per ISO week ('weekly') or calendar month
    ('monthly') over the overall mean. One pass: both levels come from one expanded
    aggregate, and the overall mean is a one-row aggregate broadcast back."""
    y = finite_or_null(F.col(target))
    d = panel.select(y.alias("y"), F.col(time_col).alias("t")).where("y is not null")
    lv = F.explode(F.array(
        F.struct(F.lit("weekly").alias("level"), F.weekofyear("t").alias("period")),
        F.struct(F.lit("monthly").alias("level"), F.month("t").alias("period")),
    )).alias("lp")
    per = d.select(lv, "y").groupBy("lp.level", "lp.period").agg(F.avg("y").alias("m"))
    overall = d.agg(F.avg("y").alias("mu"))
    return per.crossJoin(F.broadcast(overall)).select(
        "level", F.col("period").cast("int").alias("period"),
        F.try_divide(F.col("m"), F.col("mu")).alias("s_index"))


def with_seasonal_index(panel: DataFrame, index: DataFrame, time_col: str = "week_start") -> DataFrame:
    """Attach ``s_index_weekly`` by ISO week; the index has at most 53 rows."""
    wk = index.where("level = 'weekly'").select(F.col("period").alias("_wk"), F.col("s_index").alias("s_index_weekly"))
    return panel.join(F.broadcast(wk), F.weekofyear(time_col) == F.col("_wk"), "left").drop("_wk")


def feature_names(channels: Sequence[str], half_lives: Sequence[float], lags: Sequence[int]) -> list[tuple[str, str, str]]:
    """(feature, transformation, parameter) for every feature the job builds."""
    out = []
    for c in channels:
        out.append((c, "filled", ""))
        for h in half_lives:
            out.append((f"{c}_{_fmt(h)}_adstock", "adstock", f"half_life={_fmt(h)}"))
        for h in half_lives:
            out.append((f"S_{c}_{_fmt(h)}_adstock", "saturation", ""))
        for n in lags:
            out.append((f"{c}_lag_{n}", "lag", f"lag={n}"))
    return out


def _fmt(h: float) -> str:
    return str(int(h)) if float(h).is_integer() else str(h)


def mix_features(panel: DataFrame, channels: Sequence[str] = CHANNELS, half_lives: Sequence[float] = (1, 2),
                 lags: Sequence[int] = (1,), beta: float = 0.01, keep_raw: bool = False) -> DataFrame:
    """Per market in week order: filled channels, adstocks, saturated adstocks, lags.

    Output is wide: the panel columns plus ``<c>_<h>_adstock``, ``S_<c>_<h>_adstock`` and
    ``<c>_lag_<n>``. Channel columns hold the filled values unless ``keep_raw``, in which
    case filled values are in ``<c>__filled``.
    """
    keys, order = ["market_id"], "week_start"
    filled_name = {c: (f"{c}__filled" if keep_raw else c) for c in channels}
    fills = {filled_name[c]: series.fill_backward_forward(c, keys, order) for c in channels}
    d = panel.withColumns(fills)
    lag_cols = {}
    for c in channels:
        f = F.col(filled_name[c])
        for n in lags:
            lag_cols[f"{c}_lag_{n}"] = F.when(f.isNotNull(), series.lag_zero_filled(filled_name[c], n, keys, order))
    d = d.withColumns(lag_cols)
    specs = [(filled_name[c], h, f"{c}_{_fmt(h)}_adstock") for c in channels for h in half_lives]
    sats = [(f"{c}_{_fmt(h)}_adstock", beta, f"S_{c}_{_fmt(h)}_adstock") for c in channels for h in half_lives]
    return series.add_adstocks(d, keys, order, specs, keep_null=True, saturation=sats)


def driver_table(panel: DataFrame, half_lives: Sequence[float] = (1, 2, 3), lags: Sequence[int] = (1,),
                 beta: float = 0.01, index_source: DataFrame | None = None) -> DataFrame:
    """Everything a model term can name, one row per market-week: raw panel columns,
    engineered features, ``s_index_weekly`` and ``trend``."""
    feats = mix_features(panel, CHANNELS, half_lives, lags, beta, keep_raw=True)
    feats = feats.drop(*[f"{c}__filled" for c in CHANNELS])
    feats = series.add_trend(feats, ["market_id"], "week_start")
    idx = seasonal_index(index_source if index_source is not None else panel)
    return with_seasonal_index(feats, idx)


def holdout_cutoff(panel: DataFrame, share: float = TEST_SHARE, time_col: str = "week_start") -> DataFrame:
    """One-row frame with ``cutoff``: the first week of the test period, which holds the
    last ``ceil(share * distinct weeks)`` weeks. Distinct weeks are few (one per period)."""
    weeks = panel.select(time_col).distinct()
    w = Window.orderBy(F.col(time_col).desc())
    n_test = F.ceil(F.count("*").over(Window.partitionBy()) * F.lit(share))
    ranked = weeks.select(time_col, F.row_number().over(w).alias("rk"), n_test.alias("nt"))
    return ranked.where("rk <= nt").agg(F.min(time_col).alias("cutoff"))


def with_split(panel: DataFrame, share: float = TEST_SHARE, time_col: str = "week_start") -> DataFrame:
    """Add ``split``: 'test' for the last ``share`` of distinct weeks, else 'train'."""
    cut = holdout_cutoff(panel, share, time_col)
    return panel.crossJoin(F.broadcast(cut)).withColumn(
        "split", F.when(F.col(time_col) >= F.col("cutoff"), "test").otherwise("train")).drop("cutoff")


def scaled_drivers(drivers: DataFrame, unscaled: Sequence[str] = ("holiday",)) -> DataFrame:
    """``drivers`` with every number but ``unscaled`` on the scale of the training weeks, whose least value
    becomes 0 and greatest 1; other weeks may lie outside. The table is computed once for both passes."""
    drivers = cut_lineage(drivers)
    cols = [f.name for f in drivers.schema.fields if isinstance(f.dataType, NumericType) and f.name not in unscaled]
    stats = fe.minmax_stats(with_split(drivers).where(F.col("split") == "train"), cols)
    return drivers.withColumns({c: fe.minmax_expr(c, *stats[c]) for c in cols})


def panel_sql_ctes() -> str:
    """SQL common table expressions for the panel with one row per market-week (the same
    resolution as ``panel_by_week``) and its test-week cut-off; used by reference SQL."""
    cols = ["region", "units", "sales_dollars", "tv", "radio", "digital", "social", "print", "search",
            "avg_price", "competitor_price", "acv_distribution", "holiday", "oos_flag"]
    floats = {"units", "sales_dollars", "tv", "radio", "digital", "social", "print", "search", "avg_price",
              "competitor_price", "acv_distribution"}
    filled = " + ".join(
        f"(CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN 0 ELSE 1 END)" if c in floats
        else f"(CASE WHEN {c} IS NULL THEN 0 ELSE 1 END)" for c in cols)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["region", "units", "sales_dollars", "tv", "radio", "digital",
                                                        "social", "print", "search", "avg_price", "competitor_price",
                                                        "acv_distribution", "holiday", "oos_flag"])
    return f"""
panel AS (
  SELECT * FROM mix_panel
  QUALIFY row_number() OVER (PARTITION BY market_id, week_start ORDER BY ({filled}) DESC, {order}) = 1
), weeks AS (
  SELECT week_start, row_number() OVER (ORDER BY week_start DESC) AS rk, count(*) OVER () AS nw
  FROM (SELECT DISTINCT week_start FROM panel)
), cut AS (
  SELECT min(week_start) AS cutoff FROM weeks WHERE rk <= ceil(nw * {TEST_SHARE})
), split_panel AS (
  SELECT panel.*, CASE WHEN week_start >= cutoff THEN 'test' ELSE 'train' END AS split FROM panel, cut
)"""
