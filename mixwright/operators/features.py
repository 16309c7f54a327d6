"""Fitted feature transforms. Each learns a small statistics table from training rows
(one aggregate) and applies it to any frame with column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixwright.functions.columns import finite_or_null
from mixwright.operators.quantiles import exact_quantiles


def quantile_edges(df: DataFrame, col: str | Column, bins: int = 5) -> list[float]:
    """Interpolated 0, 1/bins, ..., 1 quantiles; repeated edges raise."""
    c = F.col(col) if isinstance(col, str) else col
    qs = [i / bins for i in range(bins + 1)]
    rows = exact_quantiles(df.select(c.cast("double").alias("_v")), "_v", qs).collect()
    edges = [r["value"] for r in sorted(rows, key=lambda r: r["q"])]
    if not edges:
        raise ValueError("no values to bin")
    if len(set(edges)) != len(edges):
        raise ValueError(f"repeated quantile edges: {edges}")
    return edges


def bin_index(col: str | Column, edges: Sequence[float]) -> Column:
    """Number of inner edges strictly below the value (right-closed bins, minimum in bin 0)."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.lit(0)
    for e in edges[1:-1]:
        out = out + F.when(c > F.lit(float(e)), 1).otherwise(0)
    return F.when(c.isNotNull(), out.cast("int"))


def bin_bounds(b: Column, edges: Sequence[float]) -> tuple[Column, Column]:
    arr = F.array(*[F.lit(float(e)) for e in edges])
    return F.element_at(arr, b + 1), F.element_at(arr, b + 2)


def minmax_stats(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    row = train.agg(*[F.min(finite_or_null(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                    *[F.max(finite_or_null(c)).alias(f"hi{i}") for i, c in enumerate(cols)]).collect()[0]
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def minmax_expr(col: str | Column, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min); 0 when max equals min; null for missing x. No clipping."""
    x = finite_or_null(col)
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def one_hot(col: str, levels: Sequence[str], prefix: str, drop: str | None = None) -> list[Column]:
    """One 0/1 column per level (exact match); null gives all zeros."""
    return [F.coalesce((F.col(col) == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{prefix}_{lv.lower()}")
            for lv in levels if lv != drop]


def impute_values(train: DataFrame, cols: Sequence[str], strategy: str = "mean") -> dict[str, float | None]:
    """Per column statistic over non-missing training values: mean, median or mode
    (smallest most frequent value)."""
    if strategy == "mean":
        fn = F.avg
    elif strategy == "median":
        fn = F.median
    elif strategy == "mode":
        def fn(c):
            return F.mode(c, deterministic=True)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    row = train.agg(*[fn(finite_or_null(c)).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    return {c: row[f"s{i}"] for i, c in enumerate(cols)}


def mark_best(df: DataFrame, group: Sequence[str], score: str, tie_order: Sequence[str]) -> DataFrame:
    """``best`` is true for exactly one row per group: the largest signed score, ties by
    ``tie_order`` ascending; all false when every score is null."""
    w = Window.partitionBy(*group).orderBy(F.col(score).desc_nulls_last(), *[F.col(c) for c in tie_order])
    rn = F.row_number().over(w)
    return df.withColumn("best", (rn == 1) & F.col(score).isNotNull())
