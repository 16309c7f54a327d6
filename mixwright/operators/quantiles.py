"""Exact quantiles without holding a group's values in one task.

Spark's exact ``percentile`` aggregate merges every distinct value of a group into one
buffer. For the large sales table that buffer can outgrow a task, so this module
computes the same interpolated quantiles (position ``(n - 1) q`` between order
statistics) in a distributed way:

1. rows become (group, value, count) with map-side combine, so repeated and hot values
   collapse to one row each;
2. every value gets a monotone bucket from its magnitude (about 0.07% relative width),
   and bucket counts give each bucket's rank range (a small table per group);
3. only the buckets that contain a requested rank are scanned again, and a window over
   each such bucket's sorted distinct values finds the order statistics.

No step holds more than one bucket's distinct values, and the bucket tables are small
enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-buckets per power of two of magnitude.
BUCKETS_PER_OCTAVE = 1024


def magnitude_bucket(v: Column) -> Column:
    """Monotone non-decreasing integer bucket of a double (negatives, then zero, then
    positives), ~0.07% relative width."""
    k = float(BUCKETS_PER_OCTAVE)
    pos = F.lit(3_000_000) + F.floor(F.log2(v) * k)
    neg = -F.floor(F.log2(-v) * k)
    return (F.when(v == float("inf"), F.lit(9_000_000)).when(v == float("-inf"), F.lit(-9_000_000))
            .when(v > 0, pos).when(v < 0, neg).otherwise(F.lit(1_500_000))).cast("long")


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], group: Sequence[str] = ()) -> DataFrame:
    """(group..., q, value): interpolated quantiles of non-null ``value`` per group."""
    g = list(group)
    v = F.col(value).cast("double")
    counts = (df.select(*g, v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
              .groupBy(*g, "v").agg(F.count("*").alias("w"))
              .withColumn("b", magnitude_bucket(F.col("v"))))
    buckets = counts.groupBy(*g, "b").agg(F.sum("w").alias("bw"))
    # Windows below run over the bucket table: occupied buckets per group, a small table.
    wg = Window.partitionBy(*g).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.withColumn("hi", F.sum("bw").over(wg)).withColumn("lo", F.col("hi") - F.col("bw")) \
        .withColumn("n", F.sum("bw").over(Window.partitionBy(*g)))
    # Each bucket row lists the requested ranks that fall inside it.
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    hit = (buckets.select(*g, "b", "lo", "hi", "n", F.explode(qarr).alias("q"))
           .withColumn("pos", (F.col("n") - 1).cast("double") * F.col("q"))
           .withColumn("r", F.explode(F.array(F.floor("pos").cast("long"), F.ceil("pos").cast("long"))))
           .where((F.col("r") >= F.col("lo")) & (F.col("r") < F.col("hi")))
           .select(*g, "b", "lo", "q", "pos", "r"))
    wanted = hit.select(*g, "b", "lo").distinct()
    cand = counts.join(F.broadcast(wanted), [*g, "b"])
    wb = Window.partitionBy(*g, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("c_hi", F.col("lo") + F.sum("w").over(wb)).withColumn("c_lo", F.col("c_hi") - F.col("w"))
    cd = cand.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(g)], F.col("b").alias("_b"), "v", "c_lo", "c_hi")
    cond = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(g)] + \
        [F.col("b") == F.col("_b"), F.col("r") >= F.col("c_lo"), F.col("r") < F.col("c_hi")]
    at = hit.join(cd, cond).select(*g, "q", "pos", "r", "v")
    out = at.groupBy(*g, "q", "pos").agg(F.min_by("v", "r").alias("v0"), F.max_by("v", "r").alias("v1"),
                                         F.min("r").alias("r0"))
    return out.select(*g, "q", (F.col("v0") + (F.col("pos") - F.col("r0")) * (F.col("v1") - F.col("v0"))).alias("value"))


def quantile_columns(df: DataFrame, value: str, qs: Sequence[float], names: Sequence[str],
                     group: Sequence[str] = ()) -> DataFrame:
    """(group..., <name per q>): exact interpolated quantiles side by side."""
    long = exact_quantiles(df, value, qs, group)
    qv = [float(q) for q in qs]
    wide = long.groupBy(*group).pivot("q", qv).agg(F.first("value"))
    return wide.select(*group, *[F.col(f"`{q}`").alias(n) for q, n in zip(qv, names)])
