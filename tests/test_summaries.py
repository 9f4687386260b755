"""One-row summaries, the vendor pivot and the example analysis, on hand-built tables.

The tables hold ties (the smaller id or name wins) and rows without a
territory, category or department, which count but are never named as best.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from chainring.operators import custom, hr, production, purchasing, sales
from chainring.plans import registry
from chainring.plans.views import VIEW_NAMES
from tests.helpers import make_root
from tests.test_analyses import (
    _work_order, dept, employee, header, order_line, po_line, product, stock,
)

T = dt.datetime


def territory(i, name):
    return {"territory_id": i, "name": name, "country_region_code": "US", "group_name": "NA",
            "sales_ytd": D(0), "sales_last_year": D(0), "cost_ytd": D(0), "cost_last_year": D(0),
            "modified_date": T(2020, 1, 1)}


def movement(i, kind, qty, month):
    return {"transaction_id": i, "product_id": 1, "reference_order_id": 1, "reference_order_line_id": 0,
            "transaction_date": T(2024, month, 2), "transaction_type": kind, "quantity": qty,
            "actual_cost": D(1), "modified_date": T(2024, month, 2)}


def part(i, component, qty):
    return {"bom_id": i, "product_assembly_id": 1, "component_id": component, "start_date": T(2020, 1, 1),
            "unit_measure_code": "EA", "bom_level": 1, "per_assembly_qty": qty, "modified_date": T(2020, 1, 1)}


@pytest.fixture(scope="module")
def root(spark):
    start = T(2020, 1, 1)
    staff = [employee(1, [(start, 10)], [dept(1, "Ops", start)], title="Plant Manager"),
             employee(2, [(start, 20)], [dept(2, "Lab", start, T(2021, 1, 1)), dept(1, "Ops", T(2021, 1, 1))],
                      hire=T(2025, 7, 1)),
             employee(3, [(start, 30)], [dept(2, "Lab", start)]),
             employee(4, [(start, 40)], [])]
    for person, quota in zip(staff, (100, 200, None)):
        person.update(sales_ytd=D(100), sales_quota=quota and D(quota))
    return make_root(spark, {
        "sales_territory": [territory(1, "North"), territory(2, "South")],
        "sales_order_header": [header(1, T(2024, 1, 3), 100), header(2, T(2024, 2, 3), 50),
                               header(3, T(2024, 2, 10), 150, territory=2),
                               header(4, T(2024, 3, 1), 160, territory=None)],
        "sales_order_detail": [order_line(1, 1, 1, 2, 20), order_line(2, 2, 2, 1, 10), order_line(3, 3, 3, 1, 35)],
        "product_master": [dict(product(1, "A", 5, 10, inventory=stock(10)), category_name="Bikes"),
                           dict(product(2, "B", 8, 13, inventory=stock(5)), category_name="Bikes"),
                           product(3, "C", 4, 2, inventory=stock(200))],
        "bill_of_materials": [part(1, 2, 2.0), part(2, 3, 4.0)],
        "work_order": [_work_order(1, 10, 2, T(2024, 1, 5), "Cut"), _work_order(2, 10, 1, T(2024, 1, 5), "Bent"),
                       _work_order(3, 10, 4, None, "Cut")],
        "transaction_history": [movement(1, "P", 10, 1), movement(2, "S", 4, 1), movement(3, "W", 3, 2)],
        "purchase_order_line": [po_line(1, 1, 1, 10, 1, received=None, rejected=None, status=1),
                                po_line(2, 4, 2, 20, 1, received=None, rejected=None, status=1),
                                po_line(3, 2, 2, 40, 1, rejected=1), po_line(4, 3, 3, 30, 2, received=8),
                                po_line(5, 5, 2, 20, 3), po_line(6, 6, 3, 30, 3)],
        "employee_master": staff})


YEARS = 2192 / 365.25   # from the start of 2020 to the start of 2026

SUMMARIES = [
    (sales.territory_performance_summary, {}, dict(territory_count=3, top_territory="North", company_revenue=460)),
    (sales.revenue_by_territory_summary, {}, dict(
        territories=3, total_revenue=460, top_territory="North", mean_orders_per_territory=4 / 3)),
    (sales.monthly_sales_trend_summary, {}, dict(
        months=3, mean_revenue=460 / 3, best_month="2024-02", worst_month="2024-01", overall_growth=0.6)),
    (sales.order_lookup_summary, dict(territory="North", since=None), dict(
        orders=2, revenue=150, avg_order_value=75)),
    (sales.quota_attainment_summary, {}, dict(salespeople=2, mean_attainment_pct=75, met=1, not_met=1)),
    (sales.category_revenue_summary, {}, dict(
        category_count=2, top_category="Bikes", total_revenue=65, most_products_category="Bikes")),
    (production.product_profitability_summary, {}, dict(
        top_product="A", highest_margin=5, mean_margin=8 / 3, products=3, negative_margin_count=1)),
    (production.low_inventory_summary, {}, dict(
        items=2, locations=1, value_at_risk=165, most_affected_category="Bikes")),
    (production.scrap_analysis_summary, {}, dict(
        orders=2, mean_scrap_rate_pct=15, scrapped_units=3, worst_product="A", commonest_reason="Bent")),
    (production.bom_costs_summary, dict(assembly_pattern="a"), dict(
        components=2, levels=1, total_cost=32, dearest_component="B")),
    (production.transaction_trends_summary, dict(product_id=1), dict(
        months=2, transactions=3, net_change=3, mean_monthly_quantity=8.5, busiest_month="2024-01")),
    (purchasing.pending_purchase_orders_summary, {}, dict(
        orders=2, total_value=30, vendors=2, oldest_age_days=727, top_vendor="V1")),
    (purchasing.vendor_quality_summary, {}, dict(
        vendors_evaluated=3, vendors_with_issues=2, mean_rejection_rate_pct=2.5, worst_vendor="V2",
        rejected_units=1)),
    (purchasing.spend_concentration_summary, {}, dict(
        total_spend=150, top_vendor="V2", top_vendor_share_pct=160 / 3, mean_spend_per_vendor=50,
        top3_share_pct=100)),
    (purchasing.procurement_trend_summary, {}, dict(
        months=3, total_spend=150, mean_spend=50, highest_month="2024-01", lowest_month="2024-02",
        overall_growth=-2 / 7, volatile_months=2)),
    (purchasing.compare_vendors_summary, dict(vendor_ids=(2, 3)), dict(
        vendors=2, months=3, most_consistent="V3", least_consistent="V2", preferred_vendor="V2")),
    (hr.department_headcount_summary, {}, dict(
        employees=4, departments=2, largest_department="Ops", smallest_department="Lab", mean_size=1.5)),
    (hr.compensation_by_department_summary, {}, dict(
        departments=2, overall_mean_rate=25, best_paid_department="Lab", worst_paid_department="Ops",
        company_rate_range=30)),
    (hr.employee_transfers_summary, {}, dict(
        employees_tracked=4, movers=1, mean_transfers_per_mover=1, top_mover="E 2", mean_days=1096)),
    (hr.management_vs_ic_summary, {}, dict(
        managers=1, contributors=3, management_share_pct=25, contributor_share_pct=75,
        management_mean_rate=10, contributor_mean_rate=30, pay_differential_pct=-200 / 3)),
    (hr.tenure_distribution_summary, {}, dict(
        mean_years=(3 * YEARS + 184 / 365.25) / 4, median_years=YEARS, min_years=184 / 365.25, max_years=YEARS,
        under_one_year_pct=25, highest_tenure_department="Lab", lowest_tenure_department="Ops")),
    (custom.custom_analysis_summary, {}, dict(
        products=3, revenue=65, units_scrapped=7, units_purchased=60, employees=4)),
]


@pytest.mark.parametrize("job, how, expected", SUMMARIES, ids=[s[0].__name__ for s in SUMMARIES])
def test_summary(spark, root, job, how, expected):
    rows = job(spark, root, **how).collect()
    assert len(rows) == 1
    got = {k: float(v) if isinstance(v, D) else v for k, v in rows[0].asDict().items()}
    assert got == {k: v if isinstance(v, str) else pytest.approx(v) for k, v in expected.items()}


def test_vendor_pivot_has_a_column_per_vendor(spark, root):
    df = purchasing.compare_vendors_pivot(spark, root, vendor_ids=(1, 3))
    assert df.columns == ["order_month", "1", "3"]
    assert [tuple(r) for r in df.collect()] == [
        ("2024-01", D(10), None), ("2024-02", None, D(30)), ("2024-03", None, D(30))]


def test_example_analysis_keeps_products_without_activity(spark, root):
    rows = {r.product_id: (r.units_sold, r.work_orders, r.units_scrapped, r.units_purchased)
            for r in custom.custom_analysis(spark, root).collect()}
    assert rows == {1: (2, 3, 7, 60), 2: (1, None, None, None), 3: (1, None, None, None)}


def test_registration_lists_every_view_with_its_size(spark, root):
    rows = {r.name: (r.kind, r.column_count, r.row_count) for r in registry.view_registration(spark, root).collect()}
    assert {name for name, (kind, _, _) in rows.items() if kind == "view"} == set(VIEW_NAMES)
    assert rows["vw_sales_territory_master"] == ("view", 8, 2) and rows["vw_bill_of_materials"] == ("view", 10, 2)
    assert rows["sales_territory"] == ("table", 9, 2)
