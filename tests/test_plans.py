"""Physical-plan checks: no Python in expression operators, pruned scans of the large
sales table, and no unpartitioned window over fact rows."""

from __future__ import annotations

import pytest

from mixwright.plans import attribution, mix, profiling, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [attribution.attribution_base_impact, attribution.contribution_rollup,
                                mix.adstock_search, mix.forecast_smoothing, profiling.numeric_profile,
                                sales.approx_distinct_stores, sales.resolve_product_theme],
                         ids=lambda f: f.__name__)
def test_no_python_udf(spark, sf01, fn):
    plan = _plan(fn(spark, sf01))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan


def _read_schemas(plan: str) -> list[str]:
    return [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]


def test_sales_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(sales.approx_sales_quantiles(spark, sf01))
    schemas = _read_schemas(plan)
    assert schemas
    for sch in schemas:
        assert "load_ts" not in sch and "store_id" not in sch


def test_prices_are_joined_before_rows_are_split_by_term(spark, sf01):
    above_split, split, below_split = _plan(attribution.attribution_revenue(spark, sf01)).partition("Generate inline(")
    assert split and "Join" not in above_split and "Join" in below_split


def test_series_windows_are_partitioned(spark, sf01):
    plan = _plan(mix.lag_search(spark, sf01))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "market_id" in line
