"""Plan shape: no cartesian products or nested-loop joins, and no Python
evaluation outside the fuzzy scorer."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from chainring.operators import charts, custom, entities, hr, production, purchasing, sales, sessions
from chainring.plans import registry
from chainring.sources import export, profile

MODULES = (registry, sales, production, purchasing, hr, entities, charts, sessions, custom,
           profile, export)
# Jobs that write files or run streams while they are built, and helpers that
# return something other than one DataFrame.
WRITING = {"stock_movement_reconciliation", "result_export_csv", "export_read_back", "event_log_stream", "session_state_stream",
           "export_order_lines", "register_views"}
PYTHON_ALLOWED = {"entity_resolution", "entity_resolution_blocked", "verified_context"}
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _jobs():
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in WRITING:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "root"]:
                continue
            if any(p.default is inspect.Parameter.empty for p in params[2:]):
                continue
            yield name, fn


JOBS = dict(_jobs())


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", [
    "late_vendors", "procurement_by_vendor", "product_sales", "purchase_order_header_view",
    "purchase_trends_monthly", "salesperson_effectiveness", "scrap_analysis", "vendor_lead_time",
    "vendors_master_view", "work_order_efficiency"])
def test_fact_rows_are_aggregated_by_hash(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def _pushed(df, column: str) -> bool:
    return any(column in line.split("PushedFilters:")[1].split("]")[0]
               for line in _plan(df).splitlines() if "PushedFilters:" in line)


def test_filters_reach_the_scans(spark, sf0001):
    # Long scan descriptions are cut by default.
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        assert _pushed(sales.product_sales(spark, sf0001, category="Bikes"), "category_name,Bikes")
        assert _pushed(purchasing.vendor_quality(spark, sf0001), "GreaterThanOrEqual(order_date")
        assert _pushed(purchasing.procurement_trend(spark, sf0001), "GreaterThanOrEqual(order_date")
        assert _pushed(production.transaction_trends(spark, sf0001),
                       "GreaterThanOrEqual(transaction_date")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
