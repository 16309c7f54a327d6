"""Time-series operators over panels (one row per series key and period).

Every operator takes explicit series keys and an order column; nothing depends on the
physical row order. Row-wise window operators (lags, fills, trailing sums) are plain
window functions partitioned by the series keys. The adstock recurrence
``a[t] = x[t] + r * a[t-1]`` is not a window aggregate, so it is folded over each
series' sorted values with ``aggregate``: one shuffle by series key, no Python. A series
holds one row per period, so its array is bounded by the calendar, not by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def add_trend(df: DataFrame, keys: Sequence[str], order: str, name: str = "trend") -> DataFrame:
    """``trend`` = 1, 2, ... per series in ``order``."""
    return df.withColumn(name, F.row_number().over(series_window(keys, order)))


def fill_backward_forward(col: str, keys: Sequence[str], order: str) -> Column:
    """Fill a null from the next non-null value of the series, else from the previous one."""
    w = series_window(keys, order)
    nxt = F.first(col, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    prv = F.last(col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return F.coalesce(nxt, prv)


def lag_zero_filled(col: str | Column, n: int, keys: Sequence[str], order: str) -> Column:
    """Value ``n`` rows earlier in the series; a null (or no earlier row) becomes 0."""
    c = F.col(col) if isinstance(col, str) else col
    if n == 0:
        return F.coalesce(c.cast("double"), F.lit(0.0))
    return F.coalesce(F.lag(c, n).over(series_window(keys, order)).cast("double"), F.lit(0.0))


def trailing_sum(col: str, length: int, keys: Sequence[str], order: str) -> Column:
    """Current value plus the previous ``length - 1`` values; earlier nulls count as 0,
    a null current value gives null."""
    w = series_window(keys, order).rowsBetween(1 - length, 0)
    s = F.sum(F.coalesce(F.col(col).cast("double"), F.lit(0.0))).over(w)
    return F.when(F.col(col).isNotNull(), s)


def windowed_corr(x: Column, y: Column, w) -> Column:
    """Pearson correlation over a window (pairwise complete; null when undefined)."""
    sxy = F.regr_sxy(y, x).over(w)
    den = F.sqrt(F.regr_sxx(y, x).over(w) * F.regr_syy(y, x).over(w))
    r = F.try_divide(sxy, F.when(den > 0, den))
    return F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)


def decay_rate(half_life: float) -> float:
    """Carry-over per period for a half-life in periods: 0.5 ** (1 / h)."""
    return 0.5 ** (1.0 / float(half_life))


def saturate(x: Column, alpha: Column, beta: float | Column) -> Column:
    """S-curve ``alpha (1 - exp(-beta x))``."""
    b = beta if isinstance(beta, Column) else F.lit(float(beta))
    return alpha * (F.lit(1.0) - F.exp(-b * x))


def add_adstocks(df: DataFrame, keys: Sequence[str], order: str,
                 specs: Sequence[tuple[str, float, str]], keep_null: bool = True,
                 saturation: Sequence[tuple[str, float, str]] = (), p90_round: int = 2) -> DataFrame:
    """Add adstock columns per series: ``a[t] = x[t] + r a[t-1]``, zero start, nulls
    counting as 0 in the recursion.

    ``specs``: (source column, half-life, output name). With ``keep_null`` an output is
    null where its own input is null. ``saturation``: (adstock output name, beta, output
    name): the S-curve ``alpha (1 - exp(-beta a))`` with alpha the series' interpolated
    90th percentile of that adstock, rounded to ``p90_round`` places.

    The recursion is unrolled as ``a[t] = sum_s x[s] r^(t-s)``, a running sum over a
    window: rows are cut into blocks of ``B`` rows (r^-B stays far from overflow) and each
    block adds the end value of the block before it, decayed. All windows share the
    series partitioning, so the whole computation is one shuffle by series key and runs
    in generated code, linear in the series length.
    """
    if not specs:
        return df
    block = max(1, int(500 * min(float(h) for _, h, _ in specs)))
    # Expressions are SQL text: one call each to build, however many specs there are.
    part = ", ".join(_q(k) for k in keys)
    d = df.withColumn("_pos", F.expr(f"row_number() OVER (PARTITION BY {part} ORDER BY {_q(order)}) - 1"))
    d = d.withColumns({"_blk": F.expr(f"floor(_pos / {block})"), "_u": F.expr(f"_pos % {block}")})
    in_block = f"OVER (PARTITION BY {part}, _blk ORDER BY _pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    before = f"OVER (PARTITION BY {part} ORDER BY _pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    local = {}
    for i, (src, h, _) in enumerate(specs):
        r = decay_rate(h)
        local[f"_loc{i}"] = F.expr(f"pow({r!r}D, _u) * sum(coalesce(CAST({_q(src)} AS DOUBLE), 0D) "
                                   f"* pow({1.0 / r!r}D, _u)) {in_block}")
    d = d.withColumns(local)
    outs = {}
    for i, (src, h, out) in enumerate(specs):
        r = decay_rate(h)
        a = (f"_loc{i} + pow({r!r}D, _u + 1) * "
             f"coalesce(last(CASE WHEN _u = {block - 1} THEN _loc{i} END, true) {before}, 0D)")
        outs[out] = F.expr(f"CASE WHEN {_q(src)} IS NOT NULL THEN {a} END" if keep_null else a)
    d = d.withColumns(outs).drop("_pos", "_blk", "_u", *local)
    if saturation:
        alphas = {f"_alpha{i}": F.expr(f"bround(percentile({_q(src)}, 0.9D) OVER (PARTITION BY {part}), {p90_round})")
                  for i, (src, _, _) in enumerate(saturation)}
        d = d.withColumns(alphas)
        d = d.withColumns({name: F.expr(f"_alpha{i} * (1D - exp(-{float(beta)!r}D * {_q(src)}))")
                           for i, (src, beta, name) in enumerate(saturation)}).drop(*alphas)
    return d


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def seasonal_decompose(df: DataFrame, keys: Sequence[str], order: str, value: str, period: int = 12,
                       min_cycles: int = 2, keep_missing: bool = False) -> DataFrame:
    """Additive decomposition of each series (rows with a non-null value, in ``order``).

    trend: centred moving average over ``period + 1`` rows with half weight on both ends
    (even period), null for the first and last ``period / 2`` rows. seasonal: mean
    detrended value per phase (position mod period), centred so the phase means average
    to 0. resid = value - trend - seasonal. Series shorter than ``min_cycles`` periods
    get nulls. Adds columns trend, seasonal, resid. With ``keep_missing`` rows whose
    value is null stay in the output with null components; otherwise they are dropped.
    """
    half = period // 2
    d = df.withColumn("_nn", F.col(value).isNotNull())
    if not keep_missing:
        d = d.where("_nn")
    part = [*keys, "_nn"]
    w = Window.partitionBy(*part).orderBy(order)
    pos = F.row_number().over(w) - 1
    n = F.count("*").over(Window.partitionBy(*part))
    y = F.col(value).cast("double")
    if period % 2 == 0:
        inner = F.sum(y).over(w.rowsBetween(-half, half))
        ends = F.lag(y, half).over(w) + F.lead(y, half).over(w)
        ma = (inner - 0.5 * ends) / period
    else:
        ma = F.avg(y).over(w.rowsBetween(-half, half))
    d = d.select("*", pos.alias("_pos"), n.alias("_n"), ma.alias("_ma"))
    ok = F.col("_nn") & (F.col("_n") >= min_cycles * period)
    d = d.withColumn("trend", F.when(ok & (F.col("_pos") >= half) & (F.col("_pos") < F.col("_n") - half),
                                     F.col("_ma")))
    d = d.withColumn("_phase", F.col("_pos") % period)
    pavg = F.avg(y - F.col("trend")).over(Window.partitionBy(*part, "_phase"))
    d = d.withColumn("_pavg", pavg)
    # Mean of the phase means: each phase's mean weighted once (not by its row count).
    first_of_phase = F.row_number().over(Window.partitionBy(*part, "_phase").orderBy(order)) == 1
    d = d.withColumn("_pm", F.when(first_of_phase, F.col("_pavg")))
    center = F.avg("_pm").over(Window.partitionBy(*part))
    d = d.withColumn("seasonal", F.when(ok, F.col("_pavg") - center))
    d = d.withColumn("resid", y - F.col("trend") - F.col("seasonal"))
    return d.drop("_nn", "_pos", "_n", "_ma", "_phase", "_pavg", "_pm")
