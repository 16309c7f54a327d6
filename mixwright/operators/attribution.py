"""Coefficient tables, scoring and attribution of predicted sales to model terms.

A coefficient table has columns ``term``, ``market_id`` (null for a fixed effect) and
``beta``. It describes a log-scale model: for one row,
``eta = beta_0 + u_g + sum_j (beta_j + b_gj) x_j`` and the prediction is ``exp(eta)``,
where ``u_g`` is the market's intercept and ``b_gj`` its slope for term ``j``.

Fixed effects, one for each term, become constants in column expressions. Effects of single
markets stay a table, pivoted to one row a market and joined to the data, so their number is
not limited. Scoring and attribution are then row-local projections.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixwright.functions.columns import finite_or_null, safe_div

INTERCEPT = "global_intercept"
GROUP_INTERCEPT = "intercept"

# Label forms of an imported workbook: "<term>_market_id['<market>']" for a per-market
# effect; every other label is a fixed effect.
GROUP_LABEL_PATTERN = r"^(.*)_market_id\['(.*)'\]$"


def parse_coefficient_labels(df: DataFrame, label: str = "term_label") -> DataFrame:
    """Split workbook labels into ``term`` and ``market_id``; trim ``model_version``."""
    lab = F.col(label)
    is_group = lab.rlike(GROUP_LABEL_PATTERN)
    term = F.when(is_group, F.regexp_extract(lab, GROUP_LABEL_PATTERN, 1)).otherwise(lab)
    market = F.when(is_group, F.regexp_extract(lab, GROUP_LABEL_PATTERN, 2))
    cols = [term.alias("term"), market.alias("market_id"), F.col("beta").cast("double").alias("beta")]
    if "model_version" in df.columns:
        cols.append(F.trim(F.col("model_version")).alias("model_version"))
    return df.select(*cols)


@dataclass(frozen=True)
class Coefficients:
    """Fixed effects by term, and a table of market effects.

    ``effects`` has one row a market: ``market_id``, its intercept ``_u`` and a slope
    ``_b_<term>`` for each term in ``slopes``, null where the market has none.
    """

    intercept: float
    fixed: dict[str, float]
    slopes: tuple[str, ...] = ()
    effects: DataFrame | None = None

    @staticmethod
    def from_frame(df: DataFrame) -> "Coefficients":
        rows = df.where("market_id is null").select("term", "beta").collect()
        fixed = {r["term"]: float(r["beta"]) for r in rows}
        intercept = fixed.pop(INTERCEPT, 0.0)
        of_market = df.where("market_id is not null")
        terms = sorted(r[0] for r in of_market.select("term").distinct().collect())
        if not terms:
            return Coefficients(intercept, fixed)
        slopes = tuple(t for t in terms if t != GROUP_INTERCEPT)
        named = {GROUP_INTERCEPT: "_u"} | {t: f"_b_{t}" for t in slopes}
        effects = of_market.groupBy("market_id").agg(
            *[F.max(F.when(F.col("term") == t, F.col("beta"))).alias(name) for t, name in named.items()])
        return Coefficients(intercept, fixed, slopes, effects)

    def average_effects(self) -> dict[str, float]:
        """Mean market effect by term (``GROUP_INTERCEPT`` for the intercept), over markets that have one."""
        if self.effects is None:
            return {}
        names = {"_u": GROUP_INTERCEPT} | {f"_b_{t}": t for t in self.slopes}
        row = self.effects.agg(*[F.avg(_q(c)).alias(c) for c in names]).first()
        return {t: row[c] for c, t in names.items() if row[c] is not None}


def with_group_effects(df: DataFrame, coefs: Coefficients) -> DataFrame:
    """Attach market effects (0 when a market has none)."""
    if coefs.effects is None:
        return df.withColumn("_u", F.lit(0.0))
    out = df.join(coefs.effects, on="market_id", how="left")
    return out.fillna({c: 0.0 for c in coefs.effects.columns if c != "market_id"})


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _num(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def slope_sql(coefs: Coefficients, term: str) -> str:
    """Per-row coefficient of ``term`` as SQL: fixed beta plus the market's slope."""
    b = _num(coefs.fixed[term])
    if term in coefs.slopes:
        b = f"({b} + {_q('_b_' + term)})"
    return b


def driver_sql(term: str) -> str:
    """The driver value as double; null when missing, NaN or infinite."""
    x = f"CAST({_q(term)} AS DOUBLE)"
    return f"(CASE WHEN NOT isnan({x}) AND abs({x}) != double('infinity') THEN {x} END)"


def linear_predictor_sql(coefs: Coefficients, include_group_intercept: bool = True) -> str:
    parts = [_num(coefs.intercept)] + (["_u"] if include_group_intercept else [])
    parts += [f"{slope_sql(coefs, t)} * {driver_sql(t)}" for t in coefs.fixed]
    return " + ".join(parts)


def score(df: DataFrame, coefs: Coefficients, keys: Sequence[str]) -> DataFrame:
    """``eta`` and ``prediction = exp(eta)`` per row (null when a used driver is missing).

    Expressions are built as SQL text: one call per column, whatever the term count.
    """
    missing = [t for t in coefs.fixed if t not in df.columns]
    if missing:
        raise KeyError(f"drivers missing from the data: {missing}")
    d = with_group_effects(df, coefs)
    return d.select(*keys, F.expr(linear_predictor_sql(coefs)).alias("eta")).withColumn("prediction", F.exp("eta"))


def _stack_sql(items: Sequence[tuple[str, str, str]]) -> Column:
    """One output row per (term, kind, units) item, as a single SQL generator."""
    structs = ", ".join(f"named_struct('term', '{t}', 'kind', '{k}', 'units', CAST({v} AS DOUBLE))"
                        for t, k, v in items)
    return F.expr(f"inline(array({structs}))")


def base_impact(df: DataFrame, coefs: Coefficients, keys: Sequence[str],
                base_vars: Sequence[str]) -> DataFrame:
    """Split each row's prediction into base and impact contributions.

    Base terms are ``global_intercept`` and ``base_vars`` (in that order, when in the
    model); every other fixed term is an impact term. Output columns: keys, term, kind,
    units, prediction.
    """
    d = with_group_effects(df, coefs)
    base = [t for t in base_vars if t in coefs.fixed]
    impact = [t for t in coefs.fixed if t not in base]
    idx = {t: i for i, t in enumerate(coefs.fixed)}
    bx = [F.expr(f"{slope_sql(coefs, t)} * {driver_sql(t)}").alias(f"_x{idx[t]}") for t in coefs.fixed]
    d = d.select(*keys, "_u", *bx)
    b = " + ".join([_num(coefs.intercept)] + [f"_x{idx[t]}" for t in base])
    m = " + ".join(["0D"] + [f"_x{idx[t]}" for t in impact])
    d = d.select("*", F.expr(b).alias("_b"), F.expr(m).alias("_m"))
    raw = [F.expr(f"exp(_b + _m) - exp(_b + _m - _x{idx[t]})").alias(f"_r{idx[t]}") for t in impact]
    d = d.select("*", F.expr("exp(_b + _m + _u)").alias("prediction"), *raw)
    sum_raw = " + ".join(["0D"] + [f"_r{idx[t]}" for t in impact])
    sum_abs = " + ".join(["0D"] + [f"abs(_r{idx[t]})" for t in impact])
    d = d.select("*", F.expr(sum_raw).alias("_sr"), F.expr(sum_abs).alias("_sa"))
    items: list[tuple[str, str, str]] = [(INTERCEPT, "base", f"exp({_num(coefs.intercept)})")]
    s = _num(coefs.intercept)
    for t in base:
        nxt = f"{s} + _x{idx[t]}"
        items.append((t, "base", f"exp({nxt}) - exp({s})"))
        s = f"({nxt})"
    for t in impact:
        r = f"_r{idx[t]}"
        items.append((t, "impact", f"CASE WHEN _sa = 0 THEN {r} ELSE {r} + "
                                   f"((prediction - exp(_b)) - _sr) * abs({r}) / _sa END"))
    return d.select(*keys, "prediction", _stack_sql(items)).select(*keys, "term", "kind", "units", "prediction")


def parse_baseline_rule(action: str) -> tuple[str, float | None]:
    """Normalise a baseline action: returns (rule, number)."""
    a = (action or "").strip().lower()
    if a in ("mean", "median", "mode", "min", "max"):
        return a, None
    if a == "":
        return "zero", 0.0
    if a == "as is":
        return "as is", None
    try:
        v = float(a)
    except ValueError:
        raise ValueError(f"unknown baseline action {action!r}") from None
    if math.isnan(v):
        raise ValueError(f"unknown baseline action {action!r}")
    return "number", v


def baseline_values(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """One row per rule whose parameter is a column of ``df``: (parameter, rule, baseline).

    Statistics are over non-null finite values of the whole table, in one aggregate.
    """
    parsed = {p: parse_baseline_rule(a) for p, a in rules.items() if p in df.columns}
    aggs = []
    for i, (p, (rule, _)) in enumerate(parsed.items()):
        x = finite_or_null(F.col(f"`{p}`"))
        if rule == "mean":
            aggs.append(F.avg(x).alias(f"s{i}"))
        elif rule == "median":
            aggs.append(F.median(x).alias(f"s{i}"))
        elif rule == "mode":
            aggs.append(F.mode(x, deterministic=True).alias(f"s{i}"))
        elif rule == "min":
            aggs.append(F.min(x).alias(f"s{i}"))
        elif rule == "max":
            aggs.append(F.max(x).alias(f"s{i}"))
    stats = df.agg(*aggs) if aggs else None
    items = []
    for i, (p, (rule, num)) in enumerate(parsed.items()):
        if rule in ("mean", "median", "mode", "min", "max"):
            v = F.col(f"s{i}").cast("double")
        elif rule == "as is":
            v = F.lit(None).cast("double")
        else:
            v = F.lit(num).cast("double")
        items.append(F.struct(F.lit(p).alias("parameter"), F.lit(rule).alias("rule"), v.alias("baseline")))
    if not items:
        return df.sparkSession.createDataFrame([], "parameter string, rule string, baseline double")
    base = stats if stats is not None else df.sparkSession.range(1)
    return base.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def versus_baseline(df: DataFrame, coefs: Coefficients, keys: Sequence[str],
                    baselines: Mapping[str, tuple[str, float | None]]) -> DataFrame:
    """Split each row's lift over a baseline scenario among drivers with a baseline.

    ``baselines``: parameter -> (rule, baseline value); 'as is' keeps the row's value.
    Output: keys, term, units, prediction, baseline_prediction.
    """
    d = with_group_effects(df, coefs)
    moved = [t for t in coefs.fixed if t in baselines and baselines[t][0] != "as is"]
    if not moved:
        return df.sparkSession.createDataFrame(
            [], "market_id string, week_start date, term string, units double, prediction double, "
                "baseline_prediction double")
    deltas = [F.expr(f"{slope_sql(coefs, t)} * ({driver_sql(t)} - {_num(baselines[t][1])})").alias(f"_d{i}")
              for i, t in enumerate(moved)]
    d = d.select(*keys, F.expr(linear_predictor_sql(coefs)).alias("_eta"), *deltas)
    shift = " + ".join(f"_d{i}" for i in range(len(moved)))
    d = d.select("*", F.expr("exp(_eta)").alias("prediction"),
                 F.expr(f"exp(_eta - ({shift}))").alias("baseline_prediction"),
                 *[F.expr(f"exp(_eta) - exp(_eta - _d{i})").alias(f"_r{i}") for i in range(len(moved))])
    sum_raw = " + ".join(f"_r{i}" for i in range(len(moved)))
    sum_abs = " + ".join(f"abs(_r{i})" for i in range(len(moved)))
    d = d.select("*", F.expr(sum_raw).alias("_sr"), F.expr(sum_abs).alias("_sa"))
    items = [(t, "", f"CASE WHEN _sa = 0 THEN _r{i} ELSE _r{i} + ((prediction - baseline_prediction) - _sr) "
                     f"* abs(_r{i}) / _sa END") for i, t in enumerate(moved)]
    out = d.select(*keys, "prediction", "baseline_prediction", _stack_sql(items))
    return out.select(*keys, "term", "units", "prediction", "baseline_prediction")


def with_revenue(contrib: DataFrame, prices: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Value contributions with the row's own price: revenue = units x price.

    Without ``prices``, ``contrib`` has its ``price`` already.
    """
    j = contrib if prices is None else contrib.join(prices, on=list(keys), how="left")
    return j.select(*keys, "term", "kind", "units", (F.col("units") * F.col("price")).alias("revenue"),
                    safe_div(F.col("units"), F.col("prediction")).alias("pct_units"), "prediction")
