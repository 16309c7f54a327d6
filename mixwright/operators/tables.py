"""General table operators: type-driven projection, missing-value handling, joins with
audits, set comparison, reshaping, sampling and splits.

Operators that are one Spark call (``select``, ``filter``, ``distinct``, ``na.fill``,
``unionByName``) are used directly in the analyses and are not wrapped here.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from mixwright.functions.columns import is_missing

_FAMILIES = {
    "numeric": (NumericType,),
    "string": (StringType,),
    "datetime": (DateType, TimestampType, TimestampNTZType),
    "boolean": (BooleanType,),
}


def select_by_type(df: DataFrame, family: str, keep: Sequence[str] = ()) -> DataFrame:
    """Columns of one type family ('numeric', 'string', 'datetime', 'boolean', or
    'non_numeric'), plus ``keep`` (for example a row id)."""
    if family == "non_numeric":
        cols = [f.name for f in df.schema.fields if not isinstance(f.dataType, NumericType)]
    else:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, _FAMILIES[family])]
    return df.select(*dict.fromkeys([*keep, *cols]))


def normalize_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Blank strings, NaN and +-infinity become null."""
    out = {}
    for f in df.schema.fields:
        if cols is not None and f.name not in cols:
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            out[f.name] = F.when(F.trim(c) != "", c)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            out[f.name] = F.when(~is_missing(c, f.dataType), c)
    return df.withColumns(out) if out else df


def exclude_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is true; rows where it is null are kept."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop every column holding a missing value, found with one aggregate."""
    fields = df.schema.fields
    row = df.agg(*[F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"m{i}")
                   for i, f in enumerate(fields)]).collect()[0]
    return df.select(*[f"`{f.name}`" for i, f in enumerate(fields) if row[f"m{i}"] == 0])


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str = "first") -> DataFrame:
    """One row per key: the first or last by an explicit order (never by file order)."""
    cols = [F.col(c).asc_nulls_first() if keep == "first" else F.col(c).desc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null keys match each other; one copy of each key column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    j = left.join(r, cond, how)
    keys = [F.coalesce(left[c], r[f"_r_{c}"]).alias(c) if how in ("right", "full", "outer") else left[c]
            for c in on]
    return j.select(*keys, *[left[c] for c in left.columns if c not in on],
                    *[r[c] for c in right.columns if c not in on])


def join_outer_coalesce(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full join; a column present on both sides takes the left value, else the right."""
    shared = [c for c in left.columns if c in right.columns and c not in on]
    ren = right.select(*on, *[F.col(c).alias(f"_r_{c}") if c in shared else F.col(c)
                              for c in right.columns if c not in on])
    j = left.join(ren, list(on), "full")
    return j.select(*on, *[F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) if c in shared else F.col(c)
                           for c in left.columns if c not in on],
                    *[c for c in right.columns if c not in on and c not in shared])


def join_growth(left: DataFrame, right: DataFrame, on: Sequence[str], count: str = "count") -> DataFrame:
    """(on..., count): how many rows an inner join has for each key, found without running the join.

    Both sides hold one row a key with its ``count`` of rows, so the result can be a side of the next join.
    """
    other = right.select(*on, F.col(count).alias("_other"))
    return left.join(other, list(on)).select(*on, (F.col(count) * F.col("_other")).alias(count))


def join_shape_audit(left: DataFrame, right: DataFrame, joined: DataFrame) -> DataFrame:
    """Row and column counts of both inputs and the join result, in one union of counts."""
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows",
                                                       F.lit(len(df.columns)).alias("columns"))
             for name, df in (("left", left), ("right", right), ("result", joined))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def count_distinct_having(df: DataFrame, key: str, col: str, min_count: int = 2) -> DataFrame:
    """Keys whose number of distinct ``col`` values is at least ``min_count``."""
    return df.groupBy(key).agg(F.count_distinct(col).alias("n_distinct")).where(F.col("n_distinct") >= min_count)


def pivot_mean(df: DataFrame, index: Sequence[str], columns: str, values: Sequence[str],
               levels: Sequence[str]) -> DataFrame:
    """One column per (value, level) holding the mean; absent cells are null. Levels are
    given, so Spark needs no extra pass to discover them."""
    g = df.groupBy(*index).pivot(columns, list(levels)).agg(*[F.avg(v).alias(v) for v in values])
    if len(values) == 1:
        return g.select(*index, *[F.col(f"`{lv}`").alias(f"{values[0]}_{lv}") for lv in levels])
    return g


def unpivot_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "variable",
                 value: str = "value", drop_nulls: bool = False) -> DataFrame:
    """Wide to long; optionally without null values."""
    out = df.unpivot(list(ids), list(cols), name, value)
    return out.where(F.col(value).isNotNull()) if drop_nulls else out


def value_set_compare(a: DataFrame, b: DataFrame, members: bool = False) -> DataFrame:
    """Compare the distinct non-null values of two one-column frames: counts of a-b, b-a,
    union and intersection (``members`` returns the values tagged by set instead)."""
    va = a.select(F.col(a.columns[0]).alias("v")).where("v is not null").distinct().withColumn("_a", F.lit(1))
    vb = b.select(F.col(b.columns[0]).alias("v")).where("v is not null").distinct().withColumn("_b", F.lit(1))
    j = va.join(vb, "v", "full")
    tag = (F.when(F.col("_a").isNotNull() & F.col("_b").isNull(), "a_only")
           .when(F.col("_b").isNotNull() & F.col("_a").isNull(), "b_only").otherwise("both"))
    if members:
        return j.select("v", tag.alias("set"))
    return j.agg(F.count_if(tag == "a_only").alias("a_minus_b"), F.count_if(tag == "b_only").alias("b_minus_a"),
                 F.count("*").alias("union"), F.count_if(tag == "both").alias("intersection"))


def _unit_hash(seed: int, keys: Sequence[str]) -> Column:
    """A uniform number in [0, 1) from a seeded hash of the row key; independent of
    partitioning and file order."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def sample_fraction(df: DataFrame, fraction: float, seed: int, keys: Sequence[str]) -> DataFrame:
    """Seeded sample without replacement of about ``fraction`` of the rows."""
    return df.where(_unit_hash(seed, keys) < fraction)


def split_random(df: DataFrame, test_size: float, seed: int, keys: Sequence[str], buckets: int = 1024) -> DataFrame:
    """Add ``split``: exactly ceil(test_size x n) rows (the smallest seeded hashes) are
    'test'. The global rank comes in two levels: counts per hash bucket (a small table)
    give offsets, and only the one bucket that holds the cut is ranked row by row."""
    d = df.withColumn("_h", _unit_hash(seed, keys)).withColumn("_bk", F.floor(F.col("_h") * buckets).cast("int"))
    counts = {r["_bk"]: r["n"] for r in d.groupBy("_bk").agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    want = math.ceil(test_size * n - 1e-9)
    acc, cut_bucket, before = 0, None, 0
    for b in sorted(counts):
        if acc + counts[b] >= want:
            cut_bucket, before = b, acc
            break
        acc += counts[b]
    if cut_bucket is None or want == 0:
        return d.withColumn("split", F.lit("test" if want >= n and n > 0 else "train")).drop("_h", "_bk")
    w = Window.partitionBy("_bk").orderBy("_h", *keys)
    rank_in = F.when(F.col("_bk") == cut_bucket, F.row_number().over(w))
    test = (F.col("_bk") < cut_bucket) | ((F.col("_bk") == cut_bucket) & (rank_in <= want - before))
    return d.withColumn("split", F.when(test, "test").otherwise("train")).drop("_h", "_bk")


def split_rolling_origin(df: DataFrame, keys: Sequence[str], order: str, n_splits: int, test_len: int,
                         gap: int = 0, stride: int | None = None) -> DataFrame:
    """Time-ordered folds per series with an expanding training window: fold f tests the
    ``test_len`` rows ending ``stride x (n_splits - f)`` rows before the end, and trains on
    every row at least ``gap`` rows before the test block. Adds ``fold`` and ``role``."""
    stride = test_len if stride is None else stride
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    back = F.row_number().over(w) - 1  # 0 for the last row
    d = df.withColumn("_back", back)
    folds = F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("fold")
    d = d.select("*", folds)
    end = (F.lit(n_splits) - F.col("fold")) * stride
    role = (F.when((F.col("_back") >= end) & (F.col("_back") < end + test_len), "test")
            .when(F.col("_back") >= end + test_len + gap, "train"))
    return d.withColumn("role", role).where(F.col("role").isNotNull()).drop("_back")


def sort_offset(df: DataFrame, keys: Sequence[str], order: str, n: int) -> DataFrame:
    """Drop the first ``n`` rows of each series (warm-up rows of lagged features)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > n).drop("_rn")


def log_transform(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """ln(1 + x) per column (null for x <= -1)."""
    return df.withColumns({c: F.when(F.col(c) > -1, F.log1p(c)) for c in cols})


def inverse_log_transform(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """exp(x) - 1 per column, the inverse of ``log_transform``."""
    return df.withColumns({c: F.expm1(c) for c in cols})


def calendar_parts(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Year, month, quarter, ISO week and ISO week-year of a date, and the labels
    'yyyy', 'yyyy-m' (month unpadded) and 'yyyy-Qn'."""
    d = F.col(col).cast("date")
    return df.withColumns({
        f"{prefix}year": F.year(d), f"{prefix}month": F.month(d), f"{prefix}quarter": F.quarter(d),
        f"{prefix}iso_week": F.weekofyear(d), f"{prefix}iso_year": F.expr(f"extract(YEAROFWEEK FROM `{col}`)"),
        f"{prefix}year_label": F.year(d).cast("string"),
        f"{prefix}month_label": F.concat_ws("-", F.year(d).cast("string"), F.month(d).cast("string")),
        f"{prefix}quarter_label": F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")),
    })


def derive_columns(df: DataFrame, cols: Sequence[str], fn: Callable[[Column], Column], suffix: str = "",
                   skip_null: bool = True) -> DataFrame:
    """Apply a column function to each column (written to ``<col><suffix>``); with
    ``skip_null`` null inputs stay null without calling the function's logic."""
    out = {}
    for c in cols:
        v = fn(F.col(c))
        out[f"{c}{suffix}"] = F.when(F.col(c).isNotNull(), v) if skip_null else v
    return df.withColumns(out)
