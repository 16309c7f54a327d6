"""The weekly sales modelling job: clean six raw sources, assemble weekly features per
theme and platform, split, cap outliers, fit least squares and score held-out rows.

Scale notes. ``pos_sales`` is the only large table (one line per day, store and
product; one product holds a large share of lines). Everything that joins it to
product dimensions first aggregates it to (product, week) with map-side combine, so the
hot product becomes one row per week before any join or shuffle by product.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixwright.functions.columns import clean_text, iso_week_monday
from mixwright.operators import clean as cl
from mixwright.operators import features as fe
from mixwright.operators import linear
from mixwright.operators import series
from mixwright.session import completed_stage, job_dir, run_fingerprint
from mixwright.sources.tables import publish_table, read_partition_slice, read_table, write_parquet

log = logging.getLogger(__name__)

POS_SCHEMA = ("system_calendar_key_n bigint, store_id bigint, product_id bigint, sales_dollars_value double, "
              "sales_units_value bigint, sales_lbs_value double, load_ts timestamp_ntz")
CLEAN_POS_COLUMNS = ("date", "store_id", "product_id", "sales_dollars_value", "sales_units_value",
                     "sales_lbs_value", "load_ts")
UNKNOWN_DAY = 19000101
# Canonical manufacturer names of the vendor list.
VENDORS = ("A", "B", "F", "Others", "Private Label")
CLIENT_VENDOR = "A"
PLATFORM_FLAGS = ("amazon", "walmart", "instacart", "chewy")
POST_LAG_ROWS = 7
SEARCH_LAG_ROWS = 1
WARMUP_ROWS = 7
FEATURE_KEYS = ("theme_id", "week_start", "platform")


# ----------------------------------------------------------------------------- cleaning

def read_pos_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw point-of-sale lines read with a fixed schema."""
    return spark.read.schema(POS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/pos_sales.parquet")


def split_pos_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned lines, quarantined lines). A line is valid when its calendar key has
    exactly 8 digits forming a real yyyyMMdd date other than the feed's filler for an unknown
    day; all valid lines are kept (a bag)."""
    key = F.col("system_calendar_key_n")
    d = raw.withColumn("date", F.when(key != UNKNOWN_DAY, cl.parse_yyyymmdd(key)))
    good = d.where(F.col("date").isNotNull()).select(*CLEAN_POS_COLUMNS)
    bad = d.where(F.col("date").isNull()).drop("date")
    return good, bad


def cleaned_pos_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_pos_sales(read_pos_sales(spark, data_dir))[0]


def clean_pos_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse calendar keys, quarantine malformed ones, write the cleaned sales table."""
    out = out_dir or job_dir(spark, "clean_pos_sales")
    good, bad = split_pos_sales(read_pos_sales(spark, data_dir))
    write_parquet(bad, f"{out}/quarantine")
    write_parquet(good, f"{out}/sales")
    return spark.read.parquet(f"{out}/sales")


def vendor_frame(raw: DataFrame) -> DataFrame:
    d = raw.select(F.col("product_id"), cl.canonical_labels("vendor", VENDORS).alias("vendor"))
    return d.distinct()


def clean_product_vendor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised vendor names, junk columns dropped, one row per (product, vendor)."""
    out = out_dir or job_dir(spark, "clean_product_vendor")
    write_parquet(vendor_frame(read_table(spark, data_dir, "product_vendor")), f"{out}/vendors")
    return spark.read.parquet(f"{out}/vendors")


def theme_list_frame(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("claim_id").alias("theme_id"), clean_text("claim_name", lower=True).alias("theme_name"))


def clean_theme_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Theme keys renamed, names trimmed, collapsed and lower-cased; blanks become null."""
    out = out_dir or job_dir(spark, "clean_theme_list")
    write_parquet(theme_list_frame(read_table(spark, data_dir, "theme_list")), f"{out}/themes")
    return spark.read.parquet(f"{out}/themes")


def theme_product_frame(raw: DataFrame) -> DataFrame:
    return raw.select("product_id", F.col("claim_id").alias("theme_id"), "source_order")


def clean_theme_product(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Theme-to-product lines with their file order kept."""
    out = out_dir or job_dir(spark, "clean_theme_product")
    write_parquet(theme_product_frame(read_table(spark, data_dir, "theme_product")), f"{out}/theme_product")
    return spark.read.parquet(f"{out}/theme_product")


def weekly_social_frame(raw: DataFrame) -> DataFrame:
    s = F.col("published_date")
    ts = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(s, F.lit("yyyy-MM-dd"))) \
        .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
              F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))
    d = raw.select("theme_id", ts.alias("_ts"), "total_post").where(
        F.col("_ts").isNotNull() & F.col("theme_id").isNotNull() & F.col("total_post").isNotNull()).distinct()
    return d.groupBy("theme_id", iso_week_monday(F.col("_ts").cast("date")).alias("week_start")).agg(
        F.sum("total_post").cast("bigint").alias("total_post"))


def weekly_social_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly post totals per theme from raw daily counts."""
    out = out_dir or job_dir(spark, "weekly_social_posts")
    write_parquet(weekly_social_frame(read_table(spark, data_dir, "social_posts")), f"{out}/social_weekly")
    return spark.read.parquet(f"{out}/social_weekly")


def weekly_search_frame(raw: DataFrame) -> DataFrame:
    plat = F.lower(F.trim(F.col("platform")))
    d = raw.where(~((F.col("year_new") == 2016) & (F.col("week_number") == 53))).select(
        F.col("claim_id").alias("theme_id"), F.try_to_date(F.col("date"), "dd-MM-yyyy").alias("_d"),
        plat.alias("platform"), "search_volume").where((F.col("platform") != "") & F.col("_d").isNotNull()).distinct()
    return d.groupBy("theme_id", "platform", iso_week_monday("_d").alias("week_start")).agg(
        F.coalesce(F.sum("search_volume"), F.lit(0)).cast("bigint").alias("search_volume"))


def weekly_search_volume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly search volume per theme and platform, without the split first week of 2016."""
    out = out_dir or job_dir(spark, "weekly_search_volume")
    write_parquet(weekly_search_frame(read_table(spark, data_dir, "search_volume")), f"{out}/search_weekly")
    return spark.read.parquet(f"{out}/search_weekly")


def product_theme_frame(theme_product: DataFrame) -> DataFrame:
    """One theme per product: the claim on its line with the greatest source_order."""
    d = theme_product.where(F.col("claim_id").isNotNull())
    return d.groupBy("product_id").agg(F.max_by("claim_id", "source_order").alias("theme_id"))


def resolve_product_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed product's theme: the one on its last listed line."""
    return product_theme_frame(read_table(spark, data_dir, "theme_product"))


# ----------------------------------------------------------------------------- features

def sales_by_product_week(sales: DataFrame) -> DataFrame:
    """Map-side pre-aggregation of sales lines to (product, week)."""
    ratio = F.when(F.col("sales_lbs_value").isNotNull() & F.col("sales_dollars_value").isNotNull()
                   & (F.col("sales_dollars_value") != 0), F.col("sales_lbs_value") / F.col("sales_dollars_value"))
    return sales.groupBy("product_id", iso_week_monday("date").alias("week_start")).agg(
        F.sum("sales_units_value").alias("units"), F.sum(ratio).alias("lbs_per_dollar"),
        F.sum("sales_dollars_value").alias("dollars"))


def vendor_week_features(sales: DataFrame, vendors: DataFrame, themes: DataFrame) -> DataFrame:
    """(theme_id, week_start) with units of the client vendor and, per vendor, the summed
    pounds-per-dollar ratio and the seasonal part of weekly dollars."""
    pw = sales_by_product_week(sales)
    v = vendors.where(F.col("vendor").isNotNull())
    j = pw.join(v, "product_id").join(themes, "product_id")
    tvw = j.groupBy("theme_id", "week_start", "vendor").agg(
        F.sum("units").alias("units"), F.sum("lbs_per_dollar").alias("lbs_per_dollar"),
        F.sum("dollars").alias("dollars"))
    # The decomposition keeps every vendor-week (weeks without dollars get no seasonal
    # value), so the pre-aggregated sales feed one branch of the plan, not two.
    tvw = series.seasonal_decompose(tvw, ["theme_id", "vendor"], "week_start", "dollars", 12, keep_missing=True)
    aggs = []
    for vend in VENDORS:
        s = cl.slug(vend)
        hit = F.col("vendor") == vend
        if vend == CLIENT_VENDOR:
            aggs.append(F.sum(F.when(hit, F.col("units"))).cast("bigint").alias(f"units_{s}"))
    for vend in VENDORS:
        aggs.append(F.max(F.when(F.col("vendor") == vend, F.col("lbs_per_dollar"))).alias(f"lbs_per_dollar_{cl.slug(vend)}"))
    for vend in VENDORS:
        aggs.append(F.max(F.when(F.col("vendor") == vend, F.col("seasonal"))).alias(f"seasonal_{cl.slug(vend)}"))
    return tvw.groupBy("theme_id", "week_start").agg(*aggs)


def platform_week_features(social: DataFrame, search: DataFrame) -> DataFrame:
    """(theme, week, platform) rows with platform flags, posts from 7 rows earlier and search volume
    from the row before, whatever weeks are missing between; each series' first 7 rows are dropped."""
    j = social.join(search, ["theme_id", "week_start"])
    w = Window.partitionBy("theme_id", "platform").orderBy("week_start")
    d = j.select("theme_id", "week_start", "platform", F.lag("total_post", POST_LAG_ROWS).over(w).alias("total_post"),
                 F.lag("search_volume", SEARCH_LAG_ROWS).over(w).alias("google_platform"), F.row_number().over(w).alias("_row"),
                 *[(F.col("platform") == p).cast("int").alias(p) for p in PLATFORM_FLAGS])
    return d.where(F.col("_row") > WARMUP_ROWS).drop("_row")


FEATURE_COLUMNS = (["total_post", "google_platform", *PLATFORM_FLAGS, "units_a"]
                   + [f"lbs_per_dollar_{cl.slug(v)}" for v in VENDORS] + [f"seasonal_{cl.slug(v)}" for v in VENDORS])


def theme_week_frame(sales: DataFrame, vendors: DataFrame, theme_product: DataFrame, social: DataFrame,
                     search: DataFrame) -> DataFrame:
    themes = product_theme_frame(theme_product)
    vw = vendor_week_features(sales, vendors, themes)
    pw = platform_week_features(social, search)
    return pw.join(vw, ["theme_id", "week_start"]).select(*FEATURE_KEYS, *FEATURE_COLUMNS)


def theme_week_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly modelling table per theme and platform."""
    out = out_dir or job_dir(spark, "theme_week_features")
    raw_tp = read_table(spark, data_dir, "theme_product")
    f = theme_week_frame(cleaned_pos_sales(spark, data_dir), vendor_frame(read_table(spark, data_dir, "product_vendor")),
                         raw_tp, weekly_social_frame(read_table(spark, data_dir, "social_posts")),
                         weekly_search_frame(read_table(spark, data_dir, "search_volume")))
    write_parquet(f, f"{out}/features")
    return spark.read.parquet(f"{out}/features")


# ----------------------------------------------------------------------------- split, cap, fit, score

def quintile_edges(df: DataFrame, col: str, bins: int = 5) -> list[float]:
    return fe.quantile_edges(df, col, bins)


def bin_column(col: str, edges: Sequence[float]):
    return fe.bin_index(col, edges)


def stratified_split(df: DataFrame, keys: Sequence[str], stratum: str, test_share: float, seed: int) -> DataFrame:
    """Add ``split``: test gets ceil(share x n) rows in total, each stratum floor or ceil
    of its share (largest remainders), rows chosen by a seeded hash of the key."""
    sizes = df.groupBy(stratum).agg(F.count("*").alias("_ns"))
    rows = sizes.collect()
    total = sum(r["_ns"] for r in rows)
    want = math.ceil(test_share * total - 1e-9)
    quota = {r[stratum]: math.floor(test_share * r["_ns"] + 1e-9) for r in rows}
    frac = sorted(rows, key=lambda r: (-(test_share * r["_ns"] - quota[r[stratum]]), r[stratum]))
    for r in frac[: max(0, want - sum(quota.values()))]:
        quota[r[stratum]] += 1
    qdf = df.sparkSession.createDataFrame([(k, v) for k, v in quota.items()], f"{stratum} int, _quota long")
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    w = Window.partitionBy(stratum).orderBy(h, *keys)
    d = df.join(F.broadcast(qdf), stratum).withColumn("_r", F.row_number().over(w))
    return d.withColumn("split", F.when(F.col("_r") <= F.col("_quota"), "test").otherwise("train")).drop("_r", "_quota")


def split_frame(features: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    d = features.where(F.col("units_a").isNotNull())
    edges = quintile_edges(d, "units_a")
    d = d.withColumn("stratum", bin_column("units_a", edges))
    return stratified_split(d, FEATURE_KEYS, "stratum", test_share, seed)


def sales_train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Stratified 80/20 split of the weekly feature table by quintile of client units."""
    out = job_dir(spark, "sales_train_test_split")
    feats = theme_week_features(spark, data_dir, out)
    s = split_frame(feats, seed)
    write_parquet(s, f"{out}/split")
    s = spark.read.parquet(f"{out}/split")
    target = ["units_a"]
    for part in ("train", "test"):
        rows = s.where(F.col("split") == part)
        write_parquet(rows.drop(*target, "split", "stratum"), f"{out}/{part}_features")
        write_parquet(rows.select(*FEATURE_KEYS, *target), f"{out}/{part}_target")
    return s.select(*FEATURE_KEYS, "stratum", "split")


CAP_EXCLUDE = ("units_a", *PLATFORM_FLAGS)


def cap_columns(df: DataFrame) -> list[str]:
    from pyspark.sql.types import NumericType
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in (*FEATURE_KEYS, *CAP_EXCLUDE, "stratum")]


def fit_bounds(train: DataFrame, cols: Sequence[str], k: float = 3.0) -> dict[str, tuple[float | None, float | None]]:
    """mean -/+ k sample sd per column over non-null training values (one aggregate)."""
    row = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    out = {}
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"], row[f"s{i}"]
        out[c] = (None, None) if m is None or s is None else (m - k * s, m + k * s)
    return out


def apply_caps(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    cols = {}
    for c, (lo, hi) in bounds.items():
        x = F.col(c).cast("double")
        if lo is not None:
            x = F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
        cols[c] = x
    return df.withColumns(cols)


CAPPED_COLUMNS = ("theme_id", "week_start", "platform", "units_a", "total_post", "google_platform",
                  "lbs_per_dollar_a", "lbs_per_dollar_b", "lbs_per_dollar_f", "lbs_per_dollar_others",
                  "lbs_per_dollar_private_label", "seasonal_a", "seasonal_b", "seasonal_f", "seasonal_others",
                  "seasonal_private_label")


def _train_rows(spark: SparkSession, data_dir: str, out: str, seed: int) -> tuple[DataFrame, DataFrame]:
    feats = completed_stage(spark, f"{out}/features", lambda: theme_week_frame(
        cleaned_pos_sales(spark, data_dir), vendor_frame(read_table(spark, data_dir, "product_vendor")),
        read_table(spark, data_dir, "theme_product"), weekly_social_frame(read_table(spark, data_dir, "social_posts")),
        weekly_search_frame(read_table(spark, data_dir, "search_volume"))))
    split = completed_stage(spark, f"{out}/split", lambda: split_frame(feats, seed))
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def sales_outlier_capping(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Training rows with features capped at mean -/+ 3 sd of the training values."""
    out = job_dir(spark, "sales_outlier_capping")
    train, _ = _train_rows(spark, data_dir, out, seed)
    cols = cap_columns(train)
    bounds = fit_bounds(train, cols)
    spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in bounds.items()],
                          "column_name string, lower double, upper double").write.mode("overwrite").parquet(
        f"{out}/bounds")
    return apply_caps(train, bounds).select(*CAPPED_COLUMNS)


OLS_FEATURES = (*CAPPED_COLUMNS[4:], *PLATFORM_FLAGS)


def _fit_sales_model(spark: SparkSession, data_dir: str, out: str, seed: int):
    train, test = _train_rows(spark, data_dir, out, seed)
    bounds = fit_bounds(train, cap_columns(train))
    capped = apply_caps(train, bounds)
    feats = list(OLS_FEATURES)
    fit = linear.ols(capped, "units_a", feats)
    return fit, test, capped, feats


def sales_ols_fit(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Least-squares coefficients of weekly client units on the capped features; saves the model."""
    out = job_dir(spark, "sales_ols_fit")
    fit, _, _, feats = _fit_sales_model(spark, data_dir, out, seed)
    model = linear.coefficient_frame(spark, ["intercept", *feats], fit.beta)
    write_parquet(model, f"{out}/model")
    return spark.read.parquet(f"{out}/model").select("term", "beta")


def sales_ols_inference(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Estimate, standard error, t, p-value, 95% interval and VIF per term."""
    out = job_dir(spark, "sales_ols_inference")
    fit, _, _, feats = _fit_sales_model(spark, data_dir, out, seed)
    return linear.inference_frame(spark, fit, ["intercept", *feats])


def score_rows(df: DataFrame, model: DataFrame) -> DataFrame:
    """yhat = intercept + sum beta x over the model's feature list (null if any is null)."""
    rows = model.orderBy("position").collect()
    yhat = F.lit(0.0)
    for r in rows:
        yhat = yhat + (F.lit(r["beta"]) if r["term"] == "intercept" else F.lit(r["beta"]) * F.col(r["term"]))
    return df.withColumn("yhat", yhat)


def sales_holdout_scoring(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Reload the saved sales model and predict the held-out rows."""
    out = job_dir(spark, "sales_holdout_scoring")
    fit, test, _, feats = _fit_sales_model(spark, data_dir, out, seed)
    write_parquet(linear.coefficient_frame(spark, ["intercept", *feats], fit.beta), f"{out}/model")
    model = spark.read.parquet(f"{out}/model")
    write_parquet(score_rows(test, model).select(*FEATURE_KEYS, "units_a", "yhat"), f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


SALES_SOURCES = ("pos_sales", "product_vendor", "theme_product", "theme_list", "social_posts", "search_volume")


def sales_modelling_job(spark: SparkSession, data_dir: str, seed: int = 42, run_id: str | None = None) -> DataFrame:
    """The whole sales job from raw files to scored test rows, writing every stage.

    A rerun after a stop goes on from the last completed stage: unless ``run_id`` is given, a run is known by its
    input files and parameters, so changed input starts anew.
    """
    inputs = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in SALES_SOURCES]
    out = job_dir(spark, "sales_modelling_job", run_id or run_fingerprint(spark, inputs, seed=seed))
    raw = read_pos_sales(spark, data_dir)
    good, bad = split_pos_sales(raw)
    cleaning = {
        "quarantine": lambda: bad,
        "sales_clean": lambda: good,
        "vendor_clean": lambda: vendor_frame(read_table(spark, data_dir, "product_vendor")),
        "theme_clean": lambda: theme_list_frame(read_table(spark, data_dir, "theme_list")),
        "theme_product_clean": lambda: theme_product_frame(read_table(spark, data_dir, "theme_product")),
        "social_weekly": lambda: weekly_social_frame(read_table(spark, data_dir, "social_posts")),
        "search_weekly": lambda: weekly_search_frame(read_table(spark, data_dir, "search_volume")),
    }
    # The cleaning stages are independent: submit them as concurrent Spark jobs. Any
    # failure propagates and stops the job before the next stage.
    with ThreadPoolExecutor(max_workers=len(cleaning)) as pool:
        done = dict(zip(cleaning, pool.map(lambda kv: completed_stage(spark, f"{out}/{kv[0]}", kv[1]), cleaning.items())))
    sales, vendors, tp = done["sales_clean"], done["vendor_clean"], done["theme_product_clean"]
    social, search = done["social_weekly"], done["search_weekly"]
    raw_tp = tp.select("product_id", F.col("theme_id").alias("claim_id"), "source_order")
    feats = completed_stage(spark, f"{out}/features", lambda: theme_week_frame(sales, vendors, raw_tp, social, search))
    split = completed_stage(spark, f"{out}/split", lambda: split_frame(feats, seed))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    cols = cap_columns(train)
    fitted = completed_stage(spark, f"{out}/bounds", lambda: spark.createDataFrame(
        [(c, lo, hi) for c, (lo, hi) in fit_bounds(train, cols).items()], "column_name string, lower double, upper double"))
    bounds = {r["column_name"]: (r["lower"], r["upper"]) for r in fitted.collect()}
    capped = completed_stage(spark, f"{out}/train_capped", lambda: apply_caps(train, bounds).select(*CAPPED_COLUMNS, *PLATFORM_FLAGS))
    feats_list = list(OLS_FEATURES)
    model = completed_stage(spark, f"{out}/model", lambda: linear.coefficient_frame(
        spark, ["intercept", *feats_list], linear.ols(capped, "units_a", feats_list).beta))
    scored = completed_stage(spark, f"{out}/scored", lambda: score_rows(test, model).select(*FEATURE_KEYS, "units_a", "yhat"))
    return scored


# ----------------------------------------------------------------------------- catalog, slices, audits

PUBLISHED = ("sales_clean", "vendor_clean", "theme_clean", "theme_product_clean", "social_weekly", "search_weekly")


def publish_cleaned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six cleaned tables in the session catalog and count them back by name."""
    frames = {
        "sales_clean": cleaned_pos_sales(spark, data_dir),
        "vendor_clean": vendor_frame(read_table(spark, data_dir, "product_vendor")),
        "theme_clean": theme_list_frame(read_table(spark, data_dir, "theme_list")),
        "theme_product_clean": theme_product_frame(read_table(spark, data_dir, "theme_product")),
        "social_weekly": weekly_social_frame(read_table(spark, data_dir, "social_posts")),
        "search_weekly": weekly_search_frame(read_table(spark, data_dir, "search_volume")),
    }
    # The six writes are independent Spark jobs; run them concurrently.
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        tables = dict(zip(frames, pool.map(lambda kv: publish_table(kv[1], kv[0]), frames.items())))
    parts = []
    for name, t in tables.items():
        parts.append(t.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(t.columns)).cast("int").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_partition_slice(spark: SparkSession, data_dir: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Write cleaned sales partitioned by ISO year and week, then read one slice back."""
    params = {"year": 2017, "week": 23} if params is None else dict(params)
    out = job_dir(spark, "sales_partition_slice")
    d = cleaned_pos_sales(spark, data_dir).withColumns(
        {"year": F.expr("extract(YEAROFWEEK FROM date)").cast("int"), "week": F.weekofyear("date")})
    write_parquet(d, f"{out}/sales", partition_by=["year", "week"])
    return read_partition_slice(spark, f"{out}/sales", ["year", "week"], params).select(*CLEAN_POS_COLUMNS)


def join_audit(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Pre-join audit of key overlap, null keys, key types and rows at risk, per side.

    Each side is reduced to (key, rows) with map-side combine before the full outer join
    of keys, so a hot key costs one row.
    """
    kl = left.groupBy(F.col(key).alias("k")).agg(F.count("*").alias("nl"))
    kr = right.groupBy(F.col(key).alias("k")).agg(F.count("*").alias("nr"))
    j = kl.join(kr, "k", "full")
    nn = F.col("k").isNotNull()
    agg = j.agg(
        F.coalesce(F.sum("nl"), F.lit(0)).alias("l_rows"), F.coalesce(F.sum("nr"), F.lit(0)).alias("r_rows"),
        F.count_if(nn & F.col("nl").isNotNull()).alias("l_keys"), F.count_if(nn & F.col("nr").isNotNull()).alias("r_keys"),
        F.coalesce(F.sum(F.when(~nn, F.col("nl"))), F.lit(0)).alias("l_null"),
        F.coalesce(F.sum(F.when(~nn, F.col("nr"))), F.lit(0)).alias("r_null"),
        F.count_if(nn & F.col("nl").isNotNull() & F.col("nr").isNull()).alias("l_unk"),
        F.count_if(nn & F.col("nr").isNotNull() & F.col("nl").isNull()).alias("r_unk"),
        F.coalesce(F.sum(F.when(nn & F.col("nr").isNull(), F.col("nl"))), F.lit(0)).alias("l_unr"),
        F.coalesce(F.sum(F.when(nn & F.col("nl").isNull(), F.col("nr"))), F.lit(0)).alias("r_unr"))
    types_match = left.schema[key].dataType == right.schema[key].dataType
    lose_left = how in ("inner", "right")
    lose_right = how in ("inner", "left")
    arr = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{p}_rows").cast("bigint").alias("rows"),
                             F.col(f"{p}_keys").cast("bigint").alias("distinct_keys"),
                             F.col(f"{p}_null").cast("bigint").alias("null_keys"),
                             F.col(f"{p}_unk").cast("bigint").alias("unmatched_keys"),
                             F.col(f"{p}_unr").cast("bigint").alias("unmatched_rows"),
                             F.lit(types_match).alias("types_match"),
                             ((F.lit(lose) & (F.col(f"{p}_unr") > 0)) | (F.col(f"{p}_null") > 0)).alias("warn"))
                  for side, p, lose in (("left", "l", lose_left), ("right", "r", lose_right))])
    return agg.select(F.inline(arr))


def sales_vendor_join_audit(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """Audit of joining cleaned sales lines to the cleaned vendor list on product_id."""
    return join_audit(cleaned_pos_sales(spark, data_dir), vendor_frame(read_table(spark, data_dir, "product_vendor")),
                      "product_id", how)


def key_overlap(sources: Mapping[str, DataFrame]) -> DataFrame:
    """For every ordered pair of sources: keys only in a, only in b, in both, in either.

    One tagged union of distinct keys and one aggregate of presence flags per key.
    """
    names = list(sources)
    tagged = None
    for i, (n, df) in enumerate(sources.items()):
        t = df.select(F.col(df.columns[0]).alias("k")).where(F.col("k").isNotNull()).distinct() \
            .select("k", F.lit(1 << i).alias("bit"))
        tagged = t if tagged is None else tagged.unionByName(t)
    mask = tagged.groupBy("k").agg(F.sum("bit").alias("m"))
    aggs = []
    pairs = [(a, b) for a in range(len(names)) for b in range(len(names)) if a != b]
    for a, b in pairs:
        ia = (F.col("m").bitwiseAND(1 << a)) != 0
        ib = (F.col("m").bitwiseAND(1 << b)) != 0
        aggs += [F.count_if(ia & ~ib).alias(f"oa{a}_{b}"), F.count_if(ib & ~ia).alias(f"ob{a}_{b}"),
                 F.count_if(ia & ib).alias(f"bo{a}_{b}"), F.count_if(ia | ib).alias(f"ei{a}_{b}")]
    row = mask.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(names[a]).alias("source_a"), F.lit(names[b]).alias("source_b"),
                             F.col(f"oa{a}_{b}").alias("only_a"), F.col(f"ob{a}_{b}").alias("only_b"),
                             F.col(f"bo{a}_{b}").alias("both"), F.col(f"ei{a}_{b}").alias("either"))
                    for a, b in pairs])
    return row.select(F.inline(arr))


def theme_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which theme keys each of the four theme sources lacks relative to the others."""
    return key_overlap({
        "theme_list": read_table(spark, data_dir, "theme_list").select("claim_id"),
        "theme_product": read_table(spark, data_dir, "theme_product").select("claim_id"),
        "social_posts": read_table(spark, data_dir, "social_posts").select("theme_id"),
        "search_volume": read_table(spark, data_dir, "search_volume").select("claim_id"),
    })


# ----------------------------------------------------------------------------- approximate dashboards

def approx_sales_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 10/50/90th percentiles of dollars and units per product (rank error
    at most n / accuracy); sketches merge map-side, so the hot product costs no more
    than any other."""
    qs = [0.1, 0.5, 0.9]
    s = read_table(spark, data_dir, "pos_sales")
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                    for c in ("sales_dollars_value", "sales_units_value")])
    long = s.select("product_id", F.inline(arr)).where(F.col("v").isNotNull())
    agg = long.groupBy("product_id", "column_name").agg(
        F.count("*").alias("n"), F.percentile_approx("v", qs, accuracy).alias("_p"))
    qarr = F.array(*[F.lit(q) for q in qs])
    return agg.select("product_id", "column_name", "n", F.posexplode("_p").alias("i", "value")).select(
        "product_id", "column_name", F.element_at(qarr, F.col("i") + 1).alias("q"), "n", "value")


def approx_distinct_stores(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct selling stores per theme and week (HLL sketches), with the
    exact line count. Sketches are built per (product, week) before the join to themes
    and merged after it."""
    sales = cleaned_pos_sales(spark, data_dir).where(F.col("sales_units_value") > 0)
    pw = sales.groupBy("product_id", iso_week_monday("date").alias("week_start")).agg(
        F.hll_sketch_agg("store_id", lg_k).alias("sk"), F.count("*").alias("lines"))
    themes = product_theme_frame(read_table(spark, data_dir, "theme_product"))
    j = pw.join(themes, "product_id")
    return j.groupBy("theme_id", "week_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("stores"), F.sum("lines").cast("bigint").alias("lines"))


# ----------------------------------------------------------------------------- reference SQL

CLEAN_POS_SALES_SQL = """
SELECT CAST(try_strptime(CAST(system_calendar_key_n AS VARCHAR), '%Y%m%d') AS DATE) AS date,
       store_id, product_id, sales_dollars_value, sales_units_value, sales_lbs_value, load_ts
FROM pos_sales
WHERE regexp_full_match(CAST(system_calendar_key_n AS VARCHAR), '[0-9]{8}')
  AND try_strptime(CAST(system_calendar_key_n AS VARCHAR), '%Y%m%d') IS NOT NULL AND system_calendar_key_n <> 19000101
"""

CLEAN_THEME_PRODUCT_SQL = """
SELECT product_id, claim_id AS theme_id, source_order FROM theme_product
"""

WEEKLY_SOCIAL_POSTS_SQL = """
WITH p AS (
  SELECT theme_id, total_post,
         CASE WHEN regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(published_date, '%Y-%m-%d')
              WHEN regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(published_date, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM social_posts
), d AS (
  SELECT DISTINCT theme_id, ts, total_post FROM p
  WHERE ts IS NOT NULL AND theme_id IS NOT NULL AND total_post IS NOT NULL
)
SELECT theme_id, CAST(date_trunc('week', ts) AS DATE) AS week_start, CAST(sum(total_post) AS BIGINT) AS total_post
FROM d GROUP BY ALL
"""

WEEKLY_SEARCH_VOLUME_SQL = """
WITH d AS (
  SELECT DISTINCT claim_id AS theme_id, CAST(try_strptime(date, '%d-%m-%Y') AS DATE) AS d,
         lower(trim(platform)) AS platform, search_volume
  FROM search_volume WHERE NOT (year_new = 2016 AND week_number = 53)
)
SELECT theme_id, platform, CAST(date_trunc('week', d) AS DATE) AS week_start,
       CAST(coalesce(sum(search_volume), 0) AS BIGINT) AS search_volume
FROM d WHERE platform <> '' AND d IS NOT NULL GROUP BY ALL
"""

RESOLVE_PRODUCT_THEME_SQL = """
SELECT product_id, arg_max(claim_id, source_order) AS theme_id
FROM theme_product WHERE claim_id IS NOT NULL GROUP BY product_id
"""

THEME_KEY_OVERLAP_SQL = """
WITH k AS (
  SELECT DISTINCT 'theme_list' AS src, claim_id AS k FROM theme_list WHERE claim_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'theme_product', claim_id FROM theme_product WHERE claim_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'social_posts', theme_id FROM social_posts WHERE theme_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'search_volume', claim_id FROM search_volume WHERE claim_id IS NOT NULL
), names AS (
  SELECT * FROM (VALUES ('theme_list'), ('theme_product'), ('social_posts'), ('search_volume')) v(name)
), pairs AS (
  SELECT a.name AS source_a, b.name AS source_b FROM names a, names b WHERE a.name <> b.name
), keys AS (SELECT DISTINCT k FROM k)
SELECT p.source_a, p.source_b,
       count(*) FILTER (WHERE ka.k IS NOT NULL AND kb.k IS NULL) AS only_a,
       count(*) FILTER (WHERE kb.k IS NOT NULL AND ka.k IS NULL) AS only_b,
       count(*) FILTER (WHERE ka.k IS NOT NULL AND kb.k IS NOT NULL) AS both,
       count(*) FILTER (WHERE ka.k IS NOT NULL OR kb.k IS NOT NULL) AS either
FROM pairs p CROSS JOIN keys u
LEFT JOIN k ka ON ka.src = p.source_a AND ka.k = u.k
LEFT JOIN k kb ON kb.src = p.source_b AND kb.k = u.k
GROUP BY p.source_a, p.source_b
"""

SALES_VENDOR_JOIN_AUDIT_SQL = """
WITH a AS (
  SELECT product_id FROM pos_sales
  WHERE regexp_full_match(CAST(system_calendar_key_n AS VARCHAR), '[0-9]{8}')
    AND try_strptime(CAST(system_calendar_key_n AS VARCHAR), '%Y%m%d') IS NOT NULL AND system_calendar_key_n <> 19000101
), b AS (
  SELECT DISTINCT product_id,
         CASE WHEN lower(v) = 'a' THEN 'A' WHEN lower(v) = 'b' THEN 'B' WHEN lower(v) = 'f' THEN 'F'
              WHEN lower(v) = 'others' THEN 'Others' WHEN lower(v) = 'private label' THEN 'Private Label'
              ELSE v END AS vendor
  FROM (SELECT product_id, nullif(trim(regexp_replace(vendor, '[\\s\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+',
                                                    ' ', 'g')), '') AS v FROM product_vendor)
), ka AS (SELECT product_id AS k, count(*) AS n FROM a GROUP BY 1),
kb AS (SELECT product_id AS k, count(*) AS n FROM b GROUP BY 1)
SELECT 'left' AS side, (SELECT count(*) FROM a) AS rows,
       (SELECT count(*) FROM ka WHERE k IS NOT NULL) AS distinct_keys,
       (SELECT count(*) FROM a WHERE product_id IS NULL) AS null_keys,
       (SELECT count(*) FROM ka WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM kb WHERE k IS NOT NULL)) AS unmatched_keys,
       (SELECT coalesce(sum(n), 0) FROM ka WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM kb WHERE k IS NOT NULL))
         AS unmatched_rows,
       true AS types_match,
       (SELECT coalesce(sum(n), 0) FROM ka WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM kb WHERE k IS NOT NULL)) > 0
         OR (SELECT count(*) FROM a WHERE product_id IS NULL) > 0 AS warn
UNION ALL
SELECT 'right', (SELECT count(*) FROM b), (SELECT count(*) FROM kb WHERE k IS NOT NULL),
       (SELECT count(*) FROM b WHERE product_id IS NULL),
       (SELECT count(*) FROM kb WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM ka WHERE k IS NOT NULL)),
       (SELECT coalesce(sum(n), 0) FROM kb WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM ka WHERE k IS NOT NULL)),
       true,
       (SELECT coalesce(sum(n), 0) FROM kb WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM ka WHERE k IS NOT NULL)) > 0
         OR (SELECT count(*) FROM b WHERE product_id IS NULL) > 0
"""

CLEAN_PRODUCT_VENDOR_SQL = """
SELECT DISTINCT product_id,
       CASE WHEN lower(v) = 'a' THEN 'A' WHEN lower(v) = 'b' THEN 'B' WHEN lower(v) = 'f' THEN 'F'
            WHEN lower(v) = 'others' THEN 'Others' WHEN lower(v) = 'private label' THEN 'Private Label'
            ELSE v END AS vendor
FROM (SELECT product_id, nullif(trim(regexp_replace(vendor, '[\\s\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+', ' ', 'g')), '') AS v
      FROM product_vendor)
"""

CLEAN_THEME_LIST_SQL = """
SELECT claim_id AS theme_id,
       lower(nullif(trim(regexp_replace(claim_name, '[\\s\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+', ' ', 'g')), ''))
         AS theme_name
FROM theme_list
"""

SALES_PARTITION_SLICE_SQL = CLEAN_POS_SALES_SQL.rstrip() + """
  AND isoyear(CAST(try_strptime(CAST(system_calendar_key_n AS VARCHAR), '%Y%m%d') AS DATE)) = 2017
  AND weekofyear(CAST(try_strptime(CAST(system_calendar_key_n AS VARCHAR), '%Y%m%d') AS DATE)) = 23
"""

PUBLISH_CLEANED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count, {ncols} AS column_count"
    for name, sql, ncols in (
        ("sales_clean", CLEAN_POS_SALES_SQL, 7), ("vendor_clean", CLEAN_PRODUCT_VENDOR_SQL, 2),
        ("theme_clean", CLEAN_THEME_LIST_SQL, 2), ("theme_product_clean", CLEAN_THEME_PRODUCT_SQL, 3),
        ("social_weekly", WEEKLY_SOCIAL_POSTS_SQL, 3), ("search_weekly", WEEKLY_SEARCH_VOLUME_SQL, 4)))
