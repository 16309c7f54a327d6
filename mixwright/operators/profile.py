"""Profiling and association statistics.

Wide tables are turned long (``column_name``, ``value``) once and every statistic is a
grouped aggregate over that long table, so one scan serves all columns and group keys
(``grp`` = 'all' plus each segment) are expanded with ``explode`` rather than by running
one query per group. Pairwise statistics (correlation, covariance) are one aggregate
with one set of moments per column pair.

Exact percentiles use Spark's ``percentile`` aggregate. It partially aggregates value
counts on the map side, so its memory is bounded by the number of distinct values per
group, not by the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from mixwright.functions.columns import finite_or_null, is_missing, safe_corr, safe_div
from mixwright.operators.quantiles import exact_quantiles, quantile_columns


def floating_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (DoubleType, FloatType)) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def to_long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), finite: bool = True,
            value: str = "value") -> DataFrame:
    """(keep..., column_name, value) with value as double; with ``finite`` NaN and
    infinities become null."""
    conv = finite_or_null if finite else (lambda c: F.col(c).cast("double"))
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), conv(c).alias(value)) for c in cols])
    return df.select(*keep, F.inline(arr))


def with_groups(df: DataFrame, segment: str | None, name: str = "grp") -> DataFrame:
    """Duplicate each row into group 'all' and its segment value."""
    if segment is None:
        return df.withColumn(name, F.lit("all"))
    return df.withColumn(name, F.explode(F.array(F.lit("all"), F.col(segment).cast("string"))))


def _pct_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def percentiles(value: str | Column, qs: Sequence[float], weight: str | Column | None = None) -> Column:
    """Exact interpolated percentiles (array) of a column; optional frequency weights."""
    v = F.col(value) if isinstance(value, str) else value
    if weight is None:
        return F.percentile(v, _pct_array(qs))
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.percentile(v, _pct_array(qs), w)


# ----------------------------------------------------------------------------- summaries

def _sortable(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    x = F.col(f"`{c}`")
    if isinstance(dt, (NumericType, BooleanType)):
        num, txt, text = x.cast("double"), F.lit(None).cast("string"), x.cast("string")
    elif isinstance(dt, DateType):
        num, txt, text = F.lit(None).cast("double"), F.date_format(x, "yyyy-MM-dd"), F.date_format(x, "yyyy-MM-dd")
    else:
        num, txt, text = F.lit(None).cast("double"), x.cast("string"), x.cast("string")
    return F.struct(F.lit(c).alias("column_name"), num.alias("num"), txt.alias("txt"), text.alias("text"),
                    x.isNull().alias("is_null"))


def variable_summary(df: DataFrame, k: int = 5) -> DataFrame:
    """Per column: Spark type name, distinct non-null count, the k smallest distinct values
    as text (ascending in the column's own order; NaN sorts last)."""
    long = df.select(F.inline(F.array(*[_sortable(df, c) for c in df.columns]))).where("not is_null")
    distinct = long.select("column_name", "num", "txt", "text").distinct()
    counts = distinct.groupBy("column_name").agg(F.count("*").alias("n_distinct"))
    # row_number <= k per column is planned as a per-partition group limit before the
    # shuffle, so only k rows per column and partition move.
    rn = F.row_number().over(Window.partitionBy("column_name").orderBy("num", "txt"))
    top = (distinct.select("column_name", "num", "txt", "text", rn.alias("rn")).where(F.col("rn") <= k)
           .groupBy("column_name").agg(F.array_sort(F.collect_list(F.struct("rn", "text"))).alias("_s")))
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(df.schema.fields)],
        "column_name string, data_type string, _ord int")
    out = (types.join(counts, "column_name", "left").join(top, "column_name", "left")
           .select("column_name", "data_type", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                   F.coalesce(F.transform("_s", lambda s: s["text"]), F.array().cast("array<string>"))
                   .alias("sample_values"), "_ord"))
    return out.orderBy("_ord").drop("_ord")


def _family(dt) -> str:
    if isinstance(dt, BooleanType):
        return "boolean"
    if isinstance(dt, (NumericType, DecimalType)):
        return "numeric"
    if isinstance(dt, StringType):
        return "string"
    if isinstance(dt, (DateType, TimestampType, TimestampNTZType)):
        return "datetime"
    return "other"


def duplicate_column_pairs(df: DataFrame, cols: Sequence[str] | None = None) -> list[tuple[str, str]]:
    """Pairs (a, b), a before b, of same-type columns equal on every row (null equals
    null), found with one aggregate over all candidate pairs."""
    cols = list(df.columns if cols is None else cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]
             if df.schema[a].dataType == df.schema[b].dataType]
    if not pairs:
        return []
    row = df.agg(*[F.coalesce(F.bool_and(F.col(f"`{a}`").eqNullSafe(F.col(f"`{b}`"))), F.lit(True)).alias(f"p{i}")
                   for i, (a, b) in enumerate(pairs)]).collect()[0]
    return [p for i, p in enumerate(pairs) if row[f"p{i}"]]


def duplicate_columns(df: DataFrame) -> DataFrame:
    pairs = duplicate_column_pairs(df)
    return df.sparkSession.createDataFrame(pairs, "column_a string, column_b string")


def health_summary(df: DataFrame) -> DataFrame:
    """One row: size, type mix, missing cells, repeated rows and repeated columns.

    Missing cells and column equality come from one aggregate over the table; repeated
    rows from one distinct count; both branches run in the same job.
    """
    fields = df.schema.fields
    fams = [_family(f.dataType) for f in fields]
    miss = sum((F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)) for f in fields), F.lit(0))
    names = [f.name for f in fields]
    # A column repeats an earlier one when it equals (null-safe) any earlier same-type column on every row.
    repeats = []
    for j, b in enumerate(names):
        earlier = [a for a in names[:j] if df.schema[a].dataType == df.schema[b].dataType]
        if earlier:
            eq = [F.coalesce(F.bool_and(F.col(f"`{a}`").eqNullSafe(F.col(f"`{b}`"))), F.lit(True)) for a in earlier]
            repeats.append((F.greatest(*eq) if len(eq) > 1 else eq[0]).cast("int"))
    dup = sum(repeats, F.lit(0)) if repeats else F.lit(0)
    stats = df.agg(F.count("*").alias("n_rows"), miss.cast("bigint").alias("missing_cells"),
                   dup.cast("int").alias("duplicate_columns"))
    n_distinct = df.distinct().agg(F.count("*").alias("_d"))
    n_cols = len(fields)
    j = stats.crossJoin(n_distinct)
    return j.select(
        "n_rows", F.lit(n_cols).cast("int").alias("n_columns"),
        F.lit(fams.count("numeric")).cast("int").alias("numeric_columns"),
        F.lit(fams.count("string")).cast("int").alias("string_columns"),
        F.lit(fams.count("datetime")).cast("int").alias("datetime_columns"),
        F.lit(fams.count("boolean")).cast("int").alias("boolean_columns"),
        "missing_cells",
        (F.lit(100.0) * F.col("missing_cells") / (F.col("n_rows") * n_cols)).alias("missing_pct"),
        (F.col("n_rows") - F.col("_d")).alias("duplicate_rows"),
        (F.lit(100.0) * (F.col("n_rows") - F.col("_d")) / F.col("n_rows")).alias("duplicate_rows_pct"),
        "duplicate_columns")


def missing_summary(df: DataFrame) -> DataFrame:
    """Missing count and percentage per column, most missing first."""
    fields = df.schema.fields
    row = df.agg(F.count("*").alias("_n"),
                 *[F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)])
    arr = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").cast("bigint").alias("missing"),
                             F.lit(i).alias("_ord")) for i, f in enumerate(fields)])
    out = row.select("_n", F.inline(arr))
    return out.select("column_name", "missing", (F.lit(100.0) * F.col("missing") / F.col("_n")).alias("missing_pct"),
                      "_ord").orderBy(F.col("missing").desc(), "_ord").drop("_ord")


def outlier_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column: values beyond mean +- 3 sd, beyond 1.5 IQR, and infinities."""
    long = to_long(df, cols, finite=False, value="raw")
    long = long.withColumn("value", finite_or_null("raw"))
    stats = long.groupBy("column_name").agg(F.avg("value").alias("mu"), F.stddev_samp("value").alias("sd"))
    quart = quantile_columns(long, "value", [0.25, 0.75], ["_q1", "_q3"], ["column_name"])
    # One row per column: the statistics tables are tiny and joined by broadcast.
    j = long.join(F.broadcast(stats.join(quart, "column_name", "left")), "column_name")
    iqr = F.col("_q3") - F.col("_q1")
    v = F.col("value")
    out = j.groupBy("column_name").agg(
        F.count_if((v < F.col("mu") - 3 * F.col("sd")) | (v > F.col("mu") + 3 * F.col("sd"))).alias("n_sigma"),
        F.count_if((v < F.col("_q1") - 1.5 * iqr) | (v > F.col("_q3") + 1.5 * iqr)).alias("n_iqr"),
        F.count_if(F.abs(F.col("raw")) == F.lit(float("inf"))).alias("n_infinite"))
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _ord int")
    return order.join(out, "column_name", "left").select(
        "column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_sigma", "n_iqr", "n_infinite")],
        "_ord").orderBy("_ord").drop("_ord")


def outlier_rows(df: DataFrame, cols: Sequence[str], keys: Sequence[str], segment: str | None,
                 z_limit: float = 3.0) -> DataFrame:
    """Rows whose value lies more than ``z_limit`` sample sds from the mean, overall and
    per segment: (grp, column_name, keys..., value, z)."""
    long = with_groups(to_long(df, cols, keep=[*keys] + ([segment] if segment else [])), segment)
    long = long.where(F.col("value").isNotNull())
    stats = long.groupBy("grp", "column_name").agg(F.avg("value").alias("mu"), F.stddev_samp("value").alias("sd"))
    j = long.join(stats, ["grp", "column_name"])
    z = safe_div(F.col("value") - F.col("mu"), F.col("sd"))
    return j.select("grp", "column_name", *keys, "value", z.alias("z")).where(F.abs(F.col("z")) > z_limit)


PROFILE_QS = (0.1, 0.25, 0.5, 0.75, 0.9)


def numeric_profile(df: DataFrame, cols: Sequence[str], time_col: str, segment: str | None) -> DataFrame:
    """Per group and numeric column: counts, moments, percentiles, zeros and the first
    and last time with a value (NaN and infinities count as missing)."""
    long = with_groups(to_long(df, cols, keep=[time_col] + ([segment] if segment else [])), segment)
    v = F.col("value")
    names = ("p10", "p25", "median", "p75", "p90")
    pct = quantile_columns(long, "value", PROFILE_QS, names, ["grp", "column_name"])
    agg = long.groupBy("grp", "column_name").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"), F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.count_if(v.isNull()).alias("missing"), F.count("*").alias("_rows"),
        F.count_if(v == 0).alias("zeros"),
        F.min(F.when(v.isNotNull(), F.col(time_col))).alias("first_date"),
        F.max(F.when(v.isNotNull(), F.col(time_col))).alias("last_date"))
    agg = agg.join(pct, ["grp", "column_name"], "left")
    return agg.select(
        "grp", "column_name", "n", "mean", "sd", "min", *names,
        "max", "missing", (F.col("missing") / F.col("_rows")).alias("missing_frac"), "zeros",
        F.col("first_date").cast("date").alias("first_date"), F.col("last_date").cast("date").alias("last_date"))


def categorical_profile(df: DataFrame, cols: Sequence[str], time_col: str) -> DataFrame:
    """Per text column: missing count and share, level count (null is a level), all
    tied modes (sorted) and first and last time with a value."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                    for c in cols])
    long = df.select(F.col(time_col).alias("_t"), F.inline(arr))
    levels = long.groupBy("column_name", "value").agg(
        F.count("*").alias("cnt"), F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    nn = F.col("value").isNotNull()
    per = levels.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(~nn, F.col("cnt"))), F.lit(0)).cast("bigint").alias("missing"),
        F.sum("cnt").alias("_rows"), F.count("*").cast("bigint").alias("n_levels"),
        F.max(F.when(nn, F.col("cnt"))).alias("_mx"),
        F.min(F.when(nn, F.col("_first"))).alias("first_date"), F.max(F.when(nn, F.col("_last"))).alias("last_date"))
    modes = (levels.join(per.select("column_name", "_mx"), "column_name")
             .where(nn & (F.col("cnt") == F.col("_mx")))
             .groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("modes")))
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _ord int")
    out = order.join(per, "column_name", "left").join(modes, "column_name", "left")
    return out.select("column_name", "missing", (F.col("missing") / F.col("_rows")).alias("missing_frac"),
                      "n_levels", F.coalesce("modes", F.array().cast("array<string>")).alias("modes"),
                      F.col("first_date").cast("date").alias("first_date"),
                      F.col("last_date").cast("date").alias("last_date"), "_ord").orderBy("_ord").drop("_ord")


def frequency_top_k(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """The k most frequent non-null values per column (ties by value, binary order)."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                    for c in cols])
    counts = df.select(F.inline(arr)).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value")))
    return counts.select("column_name", rank.alias("rank"), "value", "n").where(F.col("rank") <= k)


def percentile_table(df: DataFrame, cols: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """Interpolated quantiles per column, computed without gathering a column's values
    in one task (see ``operators.quantiles``)."""
    long = to_long(df, cols, finite=False).where(F.col("value").isNotNull())
    return exact_quantiles(long, "value", qs, ["column_name"]).select("column_name", "q", "value")


def kernel_density(long: DataFrame, group: Sequence[str], same_grid: Sequence[str], points: int = 100) -> DataFrame:
    """(group..., grid_index, x, n, density): smoothed density of ``value`` in each group of text keys.

    The kernel is Gaussian with bandwidth sd n^(-1/5). Groups that agree on ``same_grid``, some of the ``group``
    columns, share an even grid from their least to their greatest value. Groups without spread have no rows.

    Each batch of distinct values adds up to one array a group, so what is shuffled doesn't grow with the values.
    """
    values = long.where(F.col("value").isNotNull())
    grid = Window.partitionBy(*same_grid)
    spread = (values.groupBy(*group).agg(F.count("*").alias("n"), F.stddev_samp("value").alias("sd"), F.min("value").alias("_lo"), F.max("value").alias("_hi"))
              .withColumns({"lo": F.min("_lo").over(grid), "hi": F.max("_hi").over(grid)})
              .where("n >= 2 and sd > 0 and _lo < _hi")
              .select(*group, "n", "lo", "hi", (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h")))
    counts = values.groupBy(*group, "value").agg(F.count("*").alias("w"))
    steps = np.arange(points) / (points - 1)

    def smooth(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, part in batch.groupby([*group, "lo", "hi", "h"], sort=False):
                *names, lo, hi, h = key
                u = (lo + (hi - lo) * steps - part["value"].to_numpy()[:, None]) / h
                rows.append((*names, part["w"].to_numpy(float) @ np.exp(-0.5 * u * u)))
            yield pd.DataFrame(rows, columns=[*group, "sums"])

    sums = counts.join(spread, list(group)).mapInPandas(smooth, ", ".join([*(f"{g} string" for g in group), "sums array<double>"]))
    sums = sums.select(*group, F.posexplode("sums").alias("grid_index", "part")).groupBy(*group, "grid_index").agg(F.sum("part").alias("total"))
    return sums.join(spread, list(group)).select(
        *group, "grid_index", (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("grid_index") / F.lit(points - 1)).alias("x"), "n",
        (F.col("total") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def density_table(df: DataFrame, cols: Sequence[str], points: int = 100) -> DataFrame:
    """Smoothed density of each column (see ``kernel_density``) with its mean, median and standard deviation."""
    long = to_long(df, cols).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    stats = stats.join(quantile_columns(long, "value", [0.5], ["median"], ["column_name"]), "column_name")
    return kernel_density(long, ["column_name"], ["column_name"], points).join(stats, "column_name").select(
        "column_name", "grid_index", "x", "density", "mean", "median", "sd")


def class_histogram(df: DataFrame, cols: Sequence[str], label: str, bins: int = 10,
                    classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Equal-width histogram per column and class on bins shared by both classes."""
    long = to_long(df, cols, keep=[label]).where(F.col("value").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    edge = lambda i: F.col("lo") + (F.col("hi") - F.col("lo")) * i / bins
    # Comparing with the very edges that are returned keeps counts and edges consistent.
    inner = F.array(*[edge(F.lit(i)) for i in range(1, bins)])
    j = long.join(F.broadcast(rng.withColumn("_inner", inner)), "column_name")  # one row a column
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.size(F.filter("_inner", lambda e: e <= F.col("value"))) + 1)
    counts = j.groupBy("column_name", F.col(label).cast("int").alias(label), b.alias("bin")).agg(
        F.count("*").alias("n"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(c, b_) for c in classes for b_ in range(1, bins + 1)], f"{label} int, bin int")
    full = rng.crossJoin(F.broadcast(grid))
    return full.join(counts, ["column_name", label, "bin"], "left").select(
        "column_name", label, "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def normality_ranking(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Jarque-Bera statistic per column (population moments); rank 1 is most normal."""
    long = to_long(df, cols).where(F.col("value").isNotNull())
    agg = long.groupBy("column_name").agg(
        F.count("*").alias("n"), F.var_pop("value").alias("_v"),
        F.skewness("value").alias("_s"), F.kurtosis("value").alias("_k"))
    ok = F.col("_v") > 0
    skew = F.when(ok, F.col("_s"))
    kurt = F.when(ok, F.col("_k") + 3)
    jb = F.col("n") / 6.0 * (skew * skew + (kurt - 3) * (kurt - 3) / 4)
    out = agg.select("column_name", "n", skew.alias("skewness"), kurt.alias("kurtosis"), jb.alias("jb"))
    out = out.withColumn("p_value", F.exp(-F.col("jb") / 2))
    # One row per column: the ranking window runs over a handful of rows.
    rank = F.row_number().over(Window.orderBy(F.col("p_value").desc_nulls_last(), "column_name"))
    return out.select("*", rank.alias("rank"))


def pair_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(column_a, column_b, n, corr, covariance) per pair over rows where both values are
    finite. Rows are expanded to one row per pair inside each task and aggregated
    map-side, so the plan holds one small aggregate whatever the number of pairs."""
    arr = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                             finite_or_null(a).alias("x"), finite_or_null(b).alias("y"))
                    for a, b in pairs])
    long = df.select(F.inline(arr))
    x, y = F.col("x"), F.col("y")
    both_x = F.when(y.isNotNull(), x)
    both_y = F.when(x.isNotNull(), y)
    return long.groupBy("column_a", "column_b").agg(
        F.regr_count(y, x).alias("n"), safe_corr(x, y).alias("corr"),
        F.covar_samp(both_x, both_y).alias("covariance"))


def correlation_table(df: DataFrame, cols: Sequence[str], threshold: float = 0.0) -> DataFrame:
    """Pearson correlation of every column pair (table order), pairwise complete."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    m = pair_moments(df, pairs)
    out = m.select("column_a", "column_b", F.col("n").cast("bigint").alias("n_pairs"), "corr",
                   F.abs("corr").alias("abs_corr"))
    if threshold > 0:
        return out.where(F.col("abs_corr") >= threshold)
    return out.where(F.col("abs_corr").isNull() | (F.col("abs_corr") >= threshold))


def covariance_table(df: DataFrame, cols: Sequence[str], top: int = 50) -> DataFrame:
    """Sample covariance for every ordered pair (diagonal included); ``top50`` marks both
    orders of the ``top`` unordered pairs with the largest absolute correlation. The
    p x p moment table is small and is ranked on the driver."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    stats = {(r["column_a"], r["column_b"]): r for r in pair_moments(df, pairs).collect()}
    order = {c: i for i, c in enumerate(cols)}
    off = [(abs(stats[(a, b)]["corr"]) if stats[(a, b)]["corr"] is not None else -1.0, order[a], order[b], a, b)
           for a, b in pairs if a != b]
    off.sort(key=lambda t: (-t[0], t[1], t[2]))
    chosen = {(t[3], t[4]) for t in off[:top]}
    rows = []
    for a, b in pairs:
        r = stats[(a, b)]
        cov = r["covariance"] if (r["n"] or 0) >= 2 else None
        flag = (a, b) in chosen
        rows.append((a, b, cov, flag))
        if a != b:
            rows.append((b, a, cov, flag))
    rows.sort(key=lambda r: (order[r[0]], order[r[1]]))
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, covariance double, top50 boolean")


def box_stats(df: DataFrame, cols: Sequence[str], segment: str) -> DataFrame:
    """n, min, quartiles and max of each column per segment (finite values)."""
    long = to_long(df, cols, keep=[segment]).where(F.col("value").isNotNull())
    agg = long.groupBy(segment, "column_name").agg(
        F.count("*").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = quantile_columns(long, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"], [segment, "column_name"])
    agg = agg.join(quart, [segment, "column_name"], "left")
    return agg.select(segment, "column_name", F.lit(None).cast("string").alias("level"), "n", "min",
                      "q1", "median", "q3", "max")


def cross_tab(df: DataFrame, segment: str, other: str) -> DataFrame:
    agg = df.groupBy(segment, F.col(other).cast("string").alias("level")).agg(F.count("*").alias("n"))
    nul = F.lit(None).cast("double")
    return agg.select(segment, F.lit(other).alias("column_name"), "level", "n",
                      nul.alias("min"), nul.alias("q1"), nul.alias("median"), nul.alias("q3"), nul.alias("max"))


def target_correlation(df: DataFrame, cols: Sequence[str], target: str, segment: str | None) -> DataFrame:
    """Pearson correlation of every column with the target, overall and per segment."""
    keep = [target] + ([segment] if segment else [])
    long = with_groups(to_long(df, cols, keep=keep), segment)
    y = finite_or_null(target)
    return long.groupBy("grp", "column_name").agg(
        F.regr_count(y, F.col("value")).alias("n_pairs"), safe_corr(F.col("value"), y).alias("corr"))


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def feature_scores(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Correlation and mutual information (decile bins, natural log) of each column
    with the target, over rows where both are finite."""
    long = to_long(df, cols, keep=[target]).withColumn("y", finite_or_null(target)) \
        .where(F.col("value").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count("*").alias("n_pairs"), safe_corr("value", "y").alias("corr"),
        F.array_distinct(percentiles("value", DECILES)).alias("_ex"),
        F.array_distinct(percentiles("y", DECILES)).alias("_ey"))
    j = long.join(F.broadcast(stats.select("column_name", "_ex", "_ey")), "column_name")  # one row a column
    bx = F.size(F.filter("_ex", lambda e: e < F.col("value")))
    by = F.size(F.filter("_ey", lambda e: e < F.col("y")))
    cell = j.groupBy("column_name", bx.alias("bx"), by.alias("by")).agg(F.count("*").alias("c"))
    n = F.sum("c").over(Window.partitionBy("column_name"))
    cx = F.sum("c").over(Window.partitionBy("column_name", "bx"))
    cy = F.sum("c").over(Window.partitionBy("column_name", "by"))
    # The windows run over the small contingency table (at most 100 cells per column).
    terms = cell.select("column_name", (F.col("c") / n).alias("p"), (cx / n).alias("px"), (cy / n).alias("py"))
    mi = terms.groupBy("column_name").agg(F.sum(F.col("p") * F.log(F.col("p") / (F.col("px") * F.col("py"))))
                                          .alias("mutual_info"))
    return stats.join(mi, "column_name", "left").select("column_name", "n_pairs", "corr", "mutual_info")


def information_value(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Weight of evidence per level and information value per feature; null levels stay
    in the class totals but add nothing."""
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("string").alias("level"))
                    for c in features])
    y = F.col(target)
    counts = df.select(y.alias("_y"), F.inline(arr)).groupBy("feature", "level").agg(
        F.count_if(F.col("_y") == 0).alias("n0"), F.count_if(F.col("_y") == 1).alias("n1"))
    tot = df.agg(F.count_if(y == 0).alias("_tot0"), F.count_if(y == 1).alias("_tot1"))
    j = counts.crossJoin(F.broadcast(tot))
    p0 = F.col("n0") / F.col("_tot0")
    p1 = F.col("n1") / F.col("_tot1")
    woe = F.when(F.col("level").isNotNull() & (F.col("n0") > 0) & (F.col("n1") > 0), F.log(p0 / p1))
    j = j.select("feature", "level", "n0", "n1", woe.alias("woe"),
                 F.coalesce((p0 - p1) * woe, F.lit(0.0)).alias("iv_part"))
    # Window over the small per-level table.
    return j.withColumn("iv", F.sum("iv_part").over(Window.partitionBy("feature")))


def correlation_ratio(df: DataFrame, cols: Sequence[str], category: str) -> DataFrame:
    """eta = sqrt(between-group / total sum of squares) per column; 0 when the numerator is 0."""
    long = to_long(df, cols, keep=[category]).where(F.col("value").isNotNull())
    g = long.groupBy("column_name", category).agg(
        F.count("*").alias("n"), F.avg("value").alias("m"), F.var_pop("value").alias("v"))
    w = Window.partitionBy("column_name")
    # Within/between decomposition from per-category moments (a small table).
    mean = F.sum(F.col("n") * F.col("m")).over(w) / F.sum("n").over(w)
    g = g.withColumn("mu", mean)
    agg = g.groupBy("column_name").agg(
        F.sum(F.col("n") * (F.col("m") - F.col("mu")) * (F.col("m") - F.col("mu"))).alias("ssb"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"))
    eta = F.when(F.col("ssb") == 0, F.lit(0.0)).otherwise(F.sqrt(F.col("ssb") / (F.col("ssb") + F.col("ssw"))))
    return agg.select("column_name", eta.alias("eta"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Correlation matrix over complete rows (all columns finite), as a p x p array."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite_or_null(c).isNotNull()
    d = df.where(cond)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    row = d.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r{i}")
                  for i, (a, b) in enumerate(pairs)]).collect()[0]
    k = len(cols)
    m = np.eye(k)
    for i, (a, b) in enumerate(pairs):
        r = row[f"r{i}"]
        m[cols.index(a), cols.index(b)] = m[cols.index(b), cols.index(a)] = np.nan if r is None else r
    return m


def pca_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Principal components of standardised columns: unit loadings (largest entry
    positive) and explained variance ratio. Only the p x p correlation matrix reaches
    the driver."""
    cols = list(cols)
    m = correlation_matrix(df, cols)
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(-vals, kind="stable")
    rows = []
    k = len(cols)
    for comp, j in enumerate(order, start=1):
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        for c, l in zip(cols, v):
            rows.append((comp, c, float(l), float(vals[j] / k)))
    return df.sparkSession.createDataFrame(rows, "component int, column_name string, loading double, "
                                                 "explained_ratio double")


def segmented_profile(df: DataFrame, segment: str, target: str) -> DataFrame:
    """Per segment: rows, share, missing-cell rate and target statistics."""
    fields = df.schema.fields
    miss = sum((F.when(is_missing(F.col(f"`{f.name}`"), f.dataType), 1).otherwise(0) for f in fields), F.lit(0))
    y = F.col(target)
    agg = df.groupBy(segment).agg(
        F.count("*").alias("n_rows"), F.sum(miss).alias("_miss"),
        F.avg(y).alias("units_mean"), F.stddev_samp(y).alias("units_sd"),
        F.min(y).alias("units_min"), F.max(y).alias("units_max"))
    tot = df.agg(F.count("*").alias("_n"))
    return agg.crossJoin(F.broadcast(tot)).select(
        segment, "n_rows", (F.col("n_rows") / F.col("_n")).alias("share"),
        (F.col("_miss") / (F.col("n_rows") * len(fields))).alias("missing_rate"),
        "units_mean", "units_sd", "units_min", "units_max")
