"""Profiling of the project tables: data health, missing values, distributions,
outliers, association with the target, and segment and series profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixwright.functions.columns import finite_or_null
from mixwright.operators import profile as prof
from mixwright.plans.panel import panel_by_week, panel_rows, panel_sql_ctes
from mixwright.sources.tables import read_table

TARGET = "units"
SEGMENT = "region"
OUTLIER_COLUMNS = ("units", "sales_dollars", "tv", "radio", "digital", "social", "print", "search",
                   "avg_price", "competitor_price", "acv_distribution")
# Percentile levels in both tails (fractions): 0.2% .. 0.8%, 1% .. 99%, 99.2% .. 99.8%.
TAIL_LEVELS = tuple([round(0.002 * i, 3) for i in range(1, 5)] + [round(0.01 * i, 2) for i in range(1, 100)]
                    + [round(0.99 + 0.002 * i, 3) for i in range(1, 5)])
SALES_MEASURES = ("sales_dollars_value", "sales_units_value", "sales_lbs_value")


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mix_panel")


def variable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, distinct count and five smallest values of each panel column."""
    return prof.variable_summary(_panel(spark, data_dir))


def health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type mix, missing cells, repeated rows and repeated columns of the raw sales lines."""
    return prof.health_summary(read_table(spark, data_dir, "pos_sales"))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per panel column, most missing first."""
    return prof.missing_summary(_panel(spark, data_dir))


MISSING_SUMMARY_SQL = """
WITH l AS (
  UNPIVOT (SELECT
    CAST(market_id IS NULL AS INT) AS market_id, CAST(region IS NULL AS INT) AS region,
    CAST(week_start IS NULL AS INT) AS week_start,
    CAST(units IS NULL OR isnan(units) OR isinf(units) AS INT) AS units,
    CAST(sales_dollars IS NULL OR isnan(sales_dollars) OR isinf(sales_dollars) AS INT) AS sales_dollars,
    CAST(tv IS NULL OR isnan(tv) OR isinf(tv) AS INT) AS tv,
    CAST(radio IS NULL OR isnan(radio) OR isinf(radio) AS INT) AS radio,
    CAST(digital IS NULL OR isnan(digital) OR isinf(digital) AS INT) AS digital,
    CAST(social IS NULL OR isnan(social) OR isinf(social) AS INT) AS social,
    CAST(print IS NULL OR isnan(print) OR isinf(print) AS INT) AS print,
    CAST(search IS NULL OR isnan(search) OR isinf(search) AS INT) AS search,
    CAST(avg_price IS NULL OR isnan(avg_price) OR isinf(avg_price) AS INT) AS avg_price,
    CAST(competitor_price IS NULL OR isnan(competitor_price) OR isinf(competitor_price) AS INT) AS competitor_price,
    CAST(acv_distribution IS NULL OR isnan(acv_distribution) OR isinf(acv_distribution) AS INT) AS acv_distribution,
    CAST(holiday IS NULL AS INT) AS holiday, CAST(oos_flag IS NULL AS INT) AS oos_flag
    FROM mix_panel)
  ON COLUMNS(*) INTO NAME column_name VALUE m
)
SELECT column_name, CAST(sum(m) AS BIGINT) AS missing, 100.0 * sum(m) / count(*) AS missing_pct
FROM l GROUP BY column_name
"""


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vendor-list columns whose values are equal on every row."""
    return prof.duplicate_columns(read_table(spark, data_dir, "product_vendor"))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-sigma and 1.5-IQR outlier counts and infinities per numeric panel column."""
    p = _panel(spark, data_dir)
    return prof.outlier_summary(p, prof.numeric_columns(p))


def outlier_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-weeks more than three sample sds from the column mean, overall and per region."""
    return prof.outlier_rows(panel_rows(spark, data_dir), OUTLIER_COLUMNS, ["market_id", "week_start"], SEGMENT)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, moments, percentiles, zeros and date span per numeric column, overall and per region."""
    p = panel_rows(spark, data_dir)
    return prof.numeric_profile(p, prof.numeric_columns(p), "week_start", SEGMENT)


def frequency_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten most frequent raw values of each text column of the search-volume feed."""
    return prof.frequency_top_k(read_table(spark, data_dir, "search_volume"), ["date", "platform"], k)


FREQUENCY_TOP_K_SQL = """
WITH l AS (
  SELECT 'date' AS column_name, date AS value FROM search_volume
  UNION ALL SELECT 'platform', platform FROM search_volume
), c AS (
  SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL
), r AS (
  SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C") AS INTEGER)
         AS rank, value, n FROM c
)
SELECT * FROM r WHERE rank <= 10
"""


def percentile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile curve of each sales measure with fine steps in both tails."""
    return prof.percentile_table(read_table(spark, data_dir, "pos_sales"), SALES_MEASURES, TAIL_LEVELS)


def density_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curve of each floating panel column with mean, median and sd."""
    p = _panel(spark, data_dir)
    return prof.density_table(p, prof.floating_columns(p))


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of each floating panel column per out-of-stock class on shared bins."""
    p = _panel(spark, data_dir)
    return prof.class_histogram(p, prof.floating_columns(p), "oos_flag")


def normality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ranked by Jarque-Bera closeness to normal."""
    p = _panel(spark, data_dir)
    return prof.normality_ranking(p, prof.floating_columns(p))


def correlation_table(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Pairwise Pearson correlation of numeric panel columns."""
    p = _panel(spark, data_dir)
    return prof.correlation_table(p, prof.numeric_columns(p), threshold)


def covariance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance matrix with the fifty most correlated pairs flagged."""
    p = _panel(spark, data_dir)
    return prof.covariance_table(p, prof.numeric_columns(p))


def bivariate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics per region of each floating column, and region x holiday counts."""
    p = _panel(spark, data_dir)
    return prof.box_stats(p, prof.floating_columns(p), SEGMENT).unionByName(prof.cross_tab(p, SEGMENT, "holiday"))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each numeric column with units, overall and per region."""
    p = panel_rows(spark, data_dir)
    return prof.target_correlation(p, prof.numeric_columns(p, exclude=[TARGET]), TARGET, SEGMENT)


def feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and decile mutual information of each driver with units."""
    p = _panel(spark, data_dir)
    return prof.feature_scores(p, prof.numeric_columns(p, exclude=[TARGET]), TARGET)


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence and information value of region and holiday for stock-outs."""
    return prof.information_value(_panel(spark, data_dir), ["region", "holiday"], "oos_flag")


INFORMATION_VALUE_SQL = """
WITH l AS (
  SELECT 'region' AS feature, region AS level, oos_flag FROM mix_panel
  UNION ALL SELECT 'holiday', CAST(holiday AS VARCHAR), oos_flag FROM mix_panel
), t AS (
  SELECT count_if(oos_flag = 0) AS tot0, count_if(oos_flag = 1) AS tot1 FROM mix_panel
), c AS (
  SELECT feature, level, count_if(oos_flag = 0) AS n0, count_if(oos_flag = 1) AS n1 FROM l GROUP BY ALL
), w AS (
  SELECT feature, level, n0, n1,
         CASE WHEN level IS NOT NULL AND n0 > 0 AND n1 > 0 THEN ln((n0 / tot0) / (n1 / tot1)) END AS woe,
         n0 / tot0 AS p0, n1 / tot1 AS p1
  FROM c, t
)
SELECT feature, level, n0, n1, woe, coalesce((p0 - p1) * woe, 0) AS iv_part,
       sum(coalesce((p0 - p1) * woe, 0)) OVER (PARTITION BY feature) AS iv
FROM w
"""


def correlation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation ratio between region and each floating panel column."""
    p = _panel(spark, data_dir)
    return prof.correlation_ratio(p, prof.floating_columns(p), SEGMENT)


def pca_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the standardised floating drivers (units excluded)."""
    p = _panel(spark, data_dir)
    return prof.pca_summary(p, prof.floating_columns(p, exclude=[TARGET]))


def segmented_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share, missing rate and target statistics per region."""
    return prof.segmented_profile(_panel(spark, data_dir), SEGMENT, TARGET)


def time_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, gaps, repeated weeks, trend slope and lag-one autocorrelation per market."""
    raw = _panel(spark, data_dir)
    shape = raw.groupBy("market_id").agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"),
        F.count("*").alias("n_rows"), F.count_distinct("week_start").alias("n_weeks"))
    shape = shape.select("*", ((F.datediff("last_week", "first_week") / 7 + 1).cast("bigint") - F.col("n_weeks"))
                         .alias("gaps"), (F.col("n_rows") - F.col("n_weeks")).alias("repeated_weeks"))
    s = panel_by_week(spark, data_dir).select("market_id", "week_start", finite_or_null("units").alias("y")) \
        .where("y is not null")
    w = Window.partitionBy("market_id").orderBy("week_start")
    first = F.min("week_start").over(Window.partitionBy("market_id"))
    s = s.select("market_id", "y", F.datediff("week_start", first).cast("double").__truediv__(7.0).alias("x"),
                 F.lag("y").over(w).alias("y_prev"))
    fit = s.groupBy("market_id").agg(F.regr_slope("y", "x").alias("slope"),
                                     prof.safe_corr("y", "y_prev").alias("acf1"))
    return shape.join(fit, "market_id", "left").select(
        "market_id", "first_week", "last_week", "n_rows", "n_weeks", "gaps", "repeated_weeks", "slope", "acf1")


PERCENTILE_TABLE_SQL = f"""
WITH l AS (
  SELECT 'sales_dollars_value' AS column_name, CAST(sales_dollars_value AS DOUBLE) AS v FROM pos_sales
  UNION ALL SELECT 'sales_units_value', CAST(sales_units_value AS DOUBLE) FROM pos_sales
  UNION ALL SELECT 'sales_lbs_value', CAST(sales_lbs_value AS DOUBLE) FROM pos_sales
), a AS (
  SELECT column_name, quantile_cont(v, CAST({list(TAIL_LEVELS)} AS DOUBLE[])) AS vals FROM l WHERE v IS NOT NULL GROUP BY column_name
)
SELECT column_name, unnest(CAST({list(TAIL_LEVELS)} AS DOUBLE[])) AS q, unnest(vals) AS value FROM a
"""


HEALTH_SUMMARY_SQL = """
WITH s AS (
  SELECT count(*) AS n_rows,
         count_if(system_calendar_key_n IS NULL) + count_if(store_id IS NULL) + count_if(product_id IS NULL)
         + count_if(sales_dollars_value IS NULL OR isnan(sales_dollars_value) OR isinf(sales_dollars_value))
         + count_if(sales_units_value IS NULL)
         + count_if(sales_lbs_value IS NULL OR isnan(sales_lbs_value) OR isinf(sales_lbs_value))
         + count_if(load_ts IS NULL) AS missing_cells,
         CAST(coalesce(bool_and(store_id IS NOT DISTINCT FROM system_calendar_key_n), true) AS INT)
         + CAST(coalesce(bool_and(product_id IS NOT DISTINCT FROM system_calendar_key_n), true)
                OR coalesce(bool_and(product_id IS NOT DISTINCT FROM store_id), true) AS INT)
         + CAST(coalesce(bool_and(sales_units_value IS NOT DISTINCT FROM system_calendar_key_n), true)
                OR coalesce(bool_and(sales_units_value IS NOT DISTINCT FROM store_id), true)
                OR coalesce(bool_and(sales_units_value IS NOT DISTINCT FROM product_id), true) AS INT)
         + CAST(coalesce(bool_and(sales_lbs_value IS NOT DISTINCT FROM sales_dollars_value), true) AS INT)
         AS duplicate_columns
  FROM pos_sales
), d AS (SELECT count(*) AS nd FROM (SELECT DISTINCT * FROM pos_sales))
SELECT n_rows, 7 AS n_columns, 6 AS numeric_columns, 0 AS string_columns, 1 AS datetime_columns,
       0 AS boolean_columns, CAST(missing_cells AS BIGINT) AS missing_cells,
       100.0 * missing_cells / (n_rows * 7) AS missing_pct, n_rows - nd AS duplicate_rows,
       100.0 * (n_rows - nd) / n_rows AS duplicate_rows_pct, duplicate_columns
FROM s, d
"""


# ----------------------------------------------------------------------------- reference SQL for panel profiles

PANEL_FLOATS = ("units", "sales_dollars", "tv", "radio", "digital", "social", "print", "search", "avg_price",
                "competitor_price", "acv_distribution")
PANEL_NUMERIC = PANEL_FLOATS + ("holiday", "oos_flag")


def _fin(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _long_sql(source: str, cols, keep: str) -> str:
    """Rows of ``source`` turned long: (keep..., column_name, x) with non-finite values as null."""
    parts = [f"SELECT {keep}, '{c}' AS column_name, {_fin(c)} AS x FROM {source}" for c in cols]
    return "\n  UNION ALL ".join(parts)


NUMERIC_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM mix_panel),
g AS (SELECT 'all' AS grp, * FROM d UNION ALL SELECT region AS grp, * FROM d),
l AS ({_long_sql("g", PANEL_NUMERIC, "grp, week_start")})
SELECT grp, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min,
       quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90, max(x) AS max,
       count(*) - count(x) AS missing, (count(*) - count(x)) / count(*) AS missing_frac,
       count_if(x = 0) AS zeros,
       min(week_start) FILTER (WHERE x IS NOT NULL) AS first_date,
       max(week_start) FILTER (WHERE x IS NOT NULL) AS last_date
FROM l GROUP BY grp, column_name
"""

OUTLIER_SUMMARY_SQL = f"""
WITH l AS ({_long_sql("mix_panel", PANEL_NUMERIC, "CAST(NULL AS INT) AS k")}),
r AS ({"  UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS raw FROM mix_panel " for c in PANEL_NUMERIC)}),
s AS (
  SELECT column_name, avg(x) AS mu, stddev_samp(x) AS sd, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
  FROM l GROUP BY column_name
), c AS (
  SELECT l.column_name,
         count_if(x < mu - 3 * sd OR x > mu + 3 * sd) AS n_sigma,
         count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_iqr
  FROM l JOIN s USING (column_name) GROUP BY l.column_name
), i AS (SELECT column_name, count_if(isinf(raw)) AS n_infinite FROM r GROUP BY column_name)
SELECT column_name, n_sigma, n_iqr, n_infinite FROM c JOIN i USING (column_name)
"""

CLASS_HISTOGRAM_SQL = f"""
WITH l AS ({_long_sql("mix_panel", PANEL_FLOATS, "oos_flag")}),
v AS (SELECT * FROM l WHERE x IS NOT NULL),
r AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM v GROUP BY column_name),
b AS (
  SELECT v.column_name, oos_flag,
         CASE WHEN hi = lo THEN 1
              ELSE 1 + len(list_filter(range(1, 10), lambda i: lo + (hi - lo) * i / 10 <= x)) END AS bin
  FROM v JOIN r USING (column_name)
), c AS (SELECT column_name, oos_flag, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (
  SELECT column_name, lo, hi, f.oos_flag, k.bin
  FROM r, (VALUES (0), (1)) f(oos_flag), (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)) k
)
SELECT grid.column_name, grid.oos_flag, grid.bin, lo + (hi - lo) * (grid.bin - 1) / 10 AS lower,
       lo + (hi - lo) * grid.bin / 10 AS upper, coalesce(c.n, 0) AS n
FROM grid LEFT JOIN c ON c.column_name = grid.column_name AND c.oos_flag = grid.oos_flag AND c.bin = grid.bin
"""


def _corr_sql(x: str, y: str) -> str:
    xm = f"CASE WHEN ({y}) IS NOT NULL THEN ({x}) END"
    ym = f"CASE WHEN ({x}) IS NOT NULL THEN ({y}) END"
    r = f"covar_pop({xm}, {ym}) / nullif(sqrt(var_pop({xm}) * var_pop({ym})), 0)"
    return f"CASE WHEN ({r}) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, {r})) END"


def _pairs_sql() -> str:
    rows = []
    cols = list(PANEL_NUMERIC)
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            x, y = _fin(a), _fin(b)
            rows.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
                        f"count(*) FILTER (WHERE ({x}) IS NOT NULL AND ({y}) IS NOT NULL) AS n_pairs, "
                        f"{_corr_sql(x, y)} AS corr FROM mix_panel")
    return "\n  UNION ALL ".join(rows)


CORRELATION_TABLE_SQL = f"""
WITH p AS ({_pairs_sql()})
SELECT column_a, column_b, n_pairs, CASE WHEN n_pairs < 2 THEN NULL ELSE corr END AS corr,
       abs(CASE WHEN n_pairs < 2 THEN NULL ELSE corr END) AS abs_corr
FROM p
"""

TARGET_CORRELATION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM mix_panel),
g AS (SELECT 'all' AS grp, * FROM d UNION ALL SELECT region AS grp, * FROM d),
l AS ({_long_sql("g", [c for c in PANEL_NUMERIC if c != "units"], "grp, " + _fin("units") + " AS y")})
SELECT grp, column_name, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_pairs,
       {_corr_sql("x", "y")} AS corr
FROM l GROUP BY grp, column_name
"""

CORRELATION_RATIO_SQL = f"""
WITH l AS ({_long_sql("mix_panel", PANEL_FLOATS, "region")}),
v AS (SELECT * FROM l WHERE x IS NOT NULL),
m AS (SELECT column_name, avg(x) AS mu FROM v GROUP BY column_name),
b AS (SELECT column_name, region, count(*) AS n, avg(x) AS mr FROM v GROUP BY column_name, region),
ssb AS (SELECT b.column_name, sum(n * (mr - mu) * (mr - mu)) AS ssb FROM b JOIN m USING (column_name) GROUP BY b.column_name),
sst AS (SELECT v.column_name, sum((x - mu) * (x - mu)) AS sst FROM v JOIN m USING (column_name) GROUP BY v.column_name)
SELECT column_name, CASE WHEN ssb = 0 THEN 0.0 ELSE sqrt(ssb / sst) END AS eta FROM ssb JOIN sst USING (column_name)
"""

SEGMENTED_PROFILE_SQL = f"""
WITH m AS (
  SELECT region, CAST(market_id IS NULL AS INT) + CAST(region IS NULL AS INT) + CAST(week_start IS NULL AS INT)
         + {" + ".join(f"CAST(({_fin(c)}) IS NULL AS INT)" for c in PANEL_FLOATS)}
         + CAST(holiday IS NULL AS INT) + CAST(oos_flag IS NULL AS INT) AS miss, units
  FROM mix_panel
)
SELECT region, count(*) AS n_rows, count(*) / (SELECT count(*) FROM mix_panel) AS share,
       sum(miss) / (count(*) * 16) AS missing_rate, avg(units) AS units_mean, stddev_samp(units) AS units_sd,
       min(units) AS units_min, max(units) AS units_max
FROM m GROUP BY region
"""

OUTLIER_DATES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM mix_panel),
g AS (SELECT 'all' AS grp, * FROM d UNION ALL SELECT region AS grp, * FROM d),
l AS ({_long_sql("g", OUTLIER_COLUMNS, "grp, market_id, week_start")}),
v AS (SELECT * FROM l WHERE x IS NOT NULL),
s AS (SELECT grp, column_name, avg(x) AS mu, stddev_samp(x) AS sd FROM v GROUP BY grp, column_name)
SELECT v.grp, v.column_name, market_id, week_start, x AS value, (x - mu) / nullif(sd, 0) AS z
FROM v JOIN s ON v.grp = s.grp AND v.column_name = s.column_name
WHERE abs((x - mu) / nullif(sd, 0)) > 3
"""

NORMALITY_RANKING_SQL = f"""
WITH l AS ({_long_sql("mix_panel", PANEL_FLOATS, "CAST(NULL AS INT) AS k")}),
v AS (SELECT * FROM l WHERE x IS NOT NULL),
m AS (SELECT column_name, avg(x) AS mu FROM v GROUP BY column_name),
c AS (
  SELECT v.column_name, count(*) AS n, avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3,
         avg(power(x - mu, 4)) AS m4
  FROM v JOIN m USING (column_name) GROUP BY v.column_name
), s AS (
  SELECT column_name, n, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
         CASE WHEN m2 > 0 THEN m4 / (m2 * m2) END AS kurtosis FROM c
), j AS (
  SELECT *, n / 6.0 * (skewness * skewness + (kurtosis - 3) * (kurtosis - 3) / 4) AS jb FROM s
)
SELECT column_name, n, skewness, kurtosis, jb, exp(-jb / 2) AS p_value,
       CAST(row_number() OVER (ORDER BY exp(-jb / 2) DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM j
"""

BIVARIATE_SUMMARY_SQL = f"""
WITH l AS ({_long_sql("mix_panel", PANEL_FLOATS, "region")}),
v AS (SELECT * FROM l WHERE x IS NOT NULL)
SELECT region, column_name, CAST(NULL AS VARCHAR) AS level, count(*) AS n, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM v GROUP BY region, column_name
UNION ALL
SELECT region, 'holiday', CAST(holiday AS VARCHAR), count(*), NULL, NULL, NULL, NULL, NULL
FROM mix_panel GROUP BY region, holiday
"""


def _duplicate_columns_sql() -> str:
    text_cols = ["vendor", "unnamed_2", "unnamed_3", "unnamed_4", "unnamed_5", "unnamed_6"]
    parts = [f"SELECT '{a}' AS column_a, '{b}' AS column_b, {i * 10 + j} AS o, "
             f"coalesce(bool_and({a} IS NOT DISTINCT FROM {b}), true) AS eq FROM product_vendor"
             for i, a in enumerate(text_cols) for j, b in enumerate(text_cols) if j > i]
    return "WITH p AS (" + "\n  UNION ALL ".join(parts) + ")\nSELECT column_a, column_b FROM p WHERE eq"


DUPLICATE_COLUMNS_SQL = _duplicate_columns_sql()

TIME_SERIES_PROFILE_SQL = "WITH " + panel_sql_ctes() + """, shape AS (
  SELECT market_id, min(week_start) AS first_week, max(week_start) AS last_week, count(*) AS n_rows,
         count(DISTINCT week_start) AS n_weeks
  FROM mix_panel GROUP BY market_id
), s AS (
  SELECT market_id, week_start, units AS y FROM panel
  WHERE units IS NOT NULL AND NOT isnan(units) AND NOT isinf(units)
), x AS (
  SELECT market_id, y, (week_start - min(week_start) OVER (PARTITION BY market_id)) / 7.0 AS x,
         lag(y) OVER (PARTITION BY market_id ORDER BY week_start) AS yp
  FROM s
), fit AS (
  SELECT market_id, regr_slope(y, x) AS slope,
         CASE WHEN covar_pop(CASE WHEN yp IS NOT NULL THEN y END, yp)
                   / nullif(sqrt(var_pop(CASE WHEN yp IS NOT NULL THEN y END) * var_pop(CASE WHEN y IS NOT NULL THEN yp END)), 0)
                   IS NULL THEN NULL
              ELSE greatest(-1.0, least(1.0, covar_pop(CASE WHEN yp IS NOT NULL THEN y END, yp)
                   / nullif(sqrt(var_pop(CASE WHEN yp IS NOT NULL THEN y END)
                                 * var_pop(CASE WHEN y IS NOT NULL THEN yp END)), 0))) END AS acf1
  FROM x GROUP BY market_id
)
SELECT market_id, first_week, last_week, n_rows, n_weeks,
       CAST((last_week - first_week) / 7 + 1 AS BIGINT) - n_weeks AS gaps, n_rows - n_weeks AS repeated_weeks,
       slope, acf1
FROM shape LEFT JOIN fit USING (market_id)
"""

DENSITY_TABLE_SQL = f"""
WITH l AS ({_long_sql("mix_panel", PANEL_FLOATS, "CAST(NULL AS INT) AS k")}),
v AS (SELECT column_name, x FROM l WHERE x IS NOT NULL),
s AS (
  SELECT column_name, count(*) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, stddev_samp(x) AS sd,
         min(x) AS lo, max(x) AS hi
  FROM v GROUP BY column_name HAVING count(*) >= 2 AND stddev_samp(x) > 0
), g AS (
  SELECT column_name, CAST(i AS INTEGER) AS grid_index, lo + (hi - lo) * i / 99 AS gx, sd * power(n, -0.2) AS h,
         n, mean, median, sd
  FROM s, range(0, 100) t(i)
)
SELECT g.column_name, grid_index, gx AS x,
       sum(exp(-0.5 * ((gx - v.x) / h) * ((gx - v.x) / h)) / sqrt(2 * pi())) / (n * h) AS density,
       mean, median, sd
FROM g JOIN v USING (column_name)
GROUP BY g.column_name, grid_index, gx, h, n, mean, median, sd
"""
