"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("pos_sales", "product_vendor", "theme_product", "theme_list", "social_posts", "search_volume",
          "mix_panel", "mix_spend", "holdout_scores", "prior_coefficients", "baseline_rules")


def run_sql(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_df, sql: str, data_dir: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark frame and the SQL result (empty when equal)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = run_sql(sql, data_dir)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return [f"columns differ: {s_cols} vs {d_cols}"]
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    if not ordered:
        s_rows = sorted(s_rows, key=lambda r: _key(_norm(r)))
        d_rows = sorted(d_rows, key=lambda r: _key(_norm(r)))
    for a, b in zip(s_rows, d_rows):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs: spark {a} vs sql {b}")
            if len(problems) > 5:
                break
    return problems
