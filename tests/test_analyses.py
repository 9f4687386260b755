"""Analyses on small hand-built tables, including the worked examples of their rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from chainring.operators import hr, production, purchasing, sales
from chainring.plans import registry
from chainring.sources import references
from tests.helpers import make_root

D = Decimal
T = dt.datetime


def header(i, when, total, territory=1, customer=1, status=5, salesperson=None, reasons=None):
    return {"sales_order_id": i, "revision_number": 1, "order_date": when, "due_date": when,
            "status": status, "online_order_flag": 0, "sales_order_number": f"SO{i}",
            "customer_id": customer, "salesperson_id": salesperson, "territory_id": territory,
            "subtotal": D(total), "tax_amt": D(0), "freight": D(0), "total_due": D(total),
            "sales_reasons": reasons, "modified_date": when}


def po_line(line, po, vendor, total, month, qty=10, received=10, rejected=0, status=4,
            ship=None, due=None, product=1):
    when = T(2024, month, 5)
    return {"purchase_order_detail_id": line, "purchase_order_id": po, "revision_number": 1,
            "status": status, "employee_id": 1, "vendor_id": vendor, "vendor_name": f"V{vendor}",
            "vendor_account_number": f"A{vendor}", "credit_rating": 1,
            "preferred_vendor_status": 1, "active_flag": 1, "ship_method": "TRUCK",
            "order_date": when, "ship_date": ship, "due_date": due or when,
            "subtotal": D(total), "tax_amt": D(0), "freight": D(0), "total_due": D(total),
            "order_qty": qty, "product_id": product, "unit_price": D(1), "line_total": D(qty),
            "received_qty": received, "rejected_qty": rejected, "stocked_qty": received,
            "modified_date": when}


def product(pid, name, cost=1, price=2, history=None, inventory=None):
    return {"product_id": pid, "name": name, "product_number": f"P{pid}", "make_flag": 1,
            "finished_goods_flag": 1, "standard_cost": D(cost), "list_price": D(price),
            "days_to_manufacture": 1, "sell_start_date": T(2020, 1, 1),
            "cost_history": history, "inventory": inventory or [], "modified_date": T(2020, 1, 1)}


@pytest.fixture(scope="module")
def trend_root(spark):
    # Monthly revenues 100, 0, 50, 100 (made-up orders).
    rows = [header(1, T(2024, 1, 3), 100), header(2, T(2024, 2, 3), 0),
            header(3, T(2024, 3, 3), 50), header(4, T(2024, 4, 3), 100, territory=None)]
    terr = [{"territory_id": 1, "name": "North", "country_region_code": "US", "group_name": "NA",
             "sales_ytd": D(0), "sales_last_year": D(0), "cost_ytd": D(0), "cost_last_year": D(0),
             "modified_date": T(2020, 1, 1)}]
    return make_root(spark, {"sales_order_header": rows, "sales_territory": terr})


def test_monthly_sales_trend_example(spark, trend_root):
    rows = sales.monthly_sales_trend(spark, trend_root).orderBy("order_month").collect()
    assert [r.growth_pct for r in rows] == [None, -100.0, None, 100.0]
    assert [r.rolling_avg_3 for r in rows] == [None, None, 50.0, 50.0]


def test_revenue_by_territory_keeps_a_null_group_and_full_shares(spark, trend_root):
    rows = {r.territory_name: r for r in sales.revenue_by_territory(spark, trend_root).collect()}
    assert set(rows) == {"North", None}
    assert rows[None].total_revenue == D(100)
    assert sum(r.revenue_share_pct for r in rows.values()) == pytest.approx(100.0)
    top = sales.revenue_by_territory(spark, trend_root, n=1).collect()
    assert [r.territory_name for r in top] == ["North"]
    assert top[0].revenue_share_pct == pytest.approx(60.0)


def test_customer_orders_always_returns_one_row(spark, trend_root):
    rows = sales.customer_orders(spark, trend_root, customer="Nobody").collect()
    assert len(rows) == 1 and rows[0].order_count == 0 and rows[0].total_revenue is None


def test_procurement_by_vendor_example(spark):
    # Orders of 100 (three lines) and 40 (one line), made up for the test.
    lines = [po_line(1, 10, 7, 100, 1), po_line(2, 10, 7, 100, 1), po_line(3, 10, 7, 100, 1),
             po_line(4, 11, 7, 40, 1)]
    root = make_root(spark, {"purchase_order_line": lines,
                             "product_master": [product(1, "Bolt")]})
    r = registry.procurement_by_vendor(spark, root).collect()[0]
    assert (r.total_spend, r.avg_po_value, r.header_spend, r.header_avg_po_value, r.po_count) == (
        D(340), 85.0, D(140), 70.0, 2)


def test_spend_concentration_example(spark):
    lines = [po_line(1, 1, 1, 10, 1), po_line(2, 2, 2, 60, 1), po_line(3, 3, 3, 30, 2)]
    root = make_root(spark, {"purchase_order_line": lines})
    rows = purchasing.spend_concentration(spark, root).orderBy("spend_rank").collect()
    assert [r.vendor_id for r in rows] == [2, 3, 1]
    assert [round(r.cumulative_share_pct, 6) for r in rows] == [60.0, 90.0, 100.0]


def test_vendor_quality_null_rates_breach_nothing(spark):
    lines = [po_line(1, 1, 1, 10, 1, qty=10, received=None, rejected=None, status=1),
             po_line(2, 2, 2, 10, 1, qty=10, received=10, rejected=1),
             po_line(3, 3, 3, 10, 1, qty=10, received=8, rejected=0)]
    root = make_root(spark, {"purchase_order_line": lines})
    got = {r.vendor_id for r in purchasing.vendor_quality(spark, root).collect()}
    assert got == {2, 3}


def test_bom_explosion_stops_at_a_cycle(spark):
    # A -> B x 2, B -> C x 3, C -> A: C with 6, then the walk stops.
    edges = [{"bom_id": 1, "product_assembly_id": 1, "component_id": 2, "start_date": T(2020, 1, 1),
              "unit_measure_code": "EA", "bom_level": 1, "per_assembly_qty": 2.0,
              "modified_date": T(2020, 1, 1)},
             {"bom_id": 2, "product_assembly_id": 2, "component_id": 3, "start_date": T(2020, 1, 1),
              "unit_measure_code": "EA", "bom_level": 2, "per_assembly_qty": 3.0,
              "modified_date": T(2020, 1, 1)},
             {"bom_id": 3, "product_assembly_id": 3, "component_id": 1, "start_date": T(2020, 1, 1),
              "unit_measure_code": "EA", "bom_level": 3, "per_assembly_qty": 5.0,
              "modified_date": T(2020, 1, 1)},
             {"bom_id": 4, "product_assembly_id": 2, "component_id": 3, "start_date": T(2020, 1, 1),
              "end_date": T(2021, 1, 1), "unit_measure_code": "EA", "bom_level": 2,
              "per_assembly_qty": 9.0, "modified_date": T(2020, 1, 1)}]
    prods = [product(1, "Gravel A", cost=10), product(2, "B", cost=4), product(3, "C", cost=1)]
    root = make_root(spark, {"bill_of_materials": edges, "product_master": prods})
    rows = {tuple(r.bom_path): r for r in production.bom_explosion(spark, root).collect()}
    assert set(rows) == {(1,), (1, 2)}
    c = rows[(1, 2)]
    assert (c.component_product_id, c.depth, c.extended_qty, c.extended_cost) == (3, 2, 6.0, 6.0)
    assert not c.is_leaf and not rows[(1,)].is_leaf


def test_transaction_trends_example(spark):
    def tx(i, kind, qty):
        return {"transaction_id": i, "product_id": 5, "reference_order_id": 1,
                "reference_order_line_id": 0, "transaction_date": T(2024, 1, 2),
                "transaction_type": kind, "quantity": qty, "actual_cost": D(1),
                "modified_date": T(2024, 1, 2)}
    # Made-up movements: P 10 (loaded twice), S 4 written as 's ', no W.
    rows = [tx(1, "P", 10), tx(1, "P", 10), tx(2, "s ", 4)]
    root = make_root(spark, {"transaction_history": rows, "product_master": [product(5, "Hub")]})
    r = production.transaction_trends(spark, root, product_id=5).collect()[0]
    assert (r.purchase_qty, r.sales_qty, r.work_qty, r.net_change, r.transaction_count) == (
        10, 4, 0, 6, 2)


def _work_order(i, qty, scrapped, end, reason=None):
    start = T(2024, 1, 1)
    return {"work_order_id": i, "product_id": 1, "order_qty": qty, "stocked_qty": qty - scrapped,
            "scrapped_qty": scrapped, "start_date": start, "end_date": end, "due_date": start,
            "scrap_reason_id": 1 if reason else None, "scrap_reason": reason,
            "modified_date": start}


def test_scrap_analysis_example(spark):
    wos = [_work_order(1, 10, 2, T(2024, 1, 5), "Bent"), _work_order(2, 10, 3, None, "Bent")]
    root = make_root(spark, {"work_order": wos, "product_master": [product(1, "Frame")]})
    rows = production.scrap_analysis(spark, root).collect()
    assert len(rows) == 1
    assert (rows[0].scrap_rate_pct, rows[0].completion_rate_pct) == (20.0, 80.0)


def test_work_order_cost_overrun_uses_the_period_in_force(spark):
    history = [{"start_date": T(2023, 1, 1), "end_date": T(2023, 12, 31), "standard_cost": D(5)},
               {"start_date": T(2024, 1, 1), "end_date": None, "standard_cost": D(2)}]
    wos = [_work_order(1, 1, 0, None), dict(_work_order(2, 1, 0, None), start_date=T(2023, 6, 1))]
    root = make_root(spark, {"work_order": wos,
                             "product_master": [product(1, "Fork", cost=3, history=history)]})
    rows = production.work_order_cost_overrun(spark, root).collect()
    assert [(r.work_order_id, r.cost_at_start, r.cost_difference) for r in rows] == [
        (2, D(5), D(2))]


def employee(i, rates, history, hire=T(2020, 1, 1), title="Engineer"):
    return {"employee_id": i, "national_id_number": str(i), "login_id": f"u{i}",
            "first_name": "E", "last_name": str(i), "job_title": title,
            "birth_date": T(1990, 1, 1), "marital_status": "S", "gender": "F",
            "hire_date": hire, "salaried_flag": 1, "vacation_hours": 0, "sick_leave_hours": 0,
            "current_flag": 1, "modified_date": hire,
            "department_history": history,
            "pay_history": [{"rate_change_date": d, "rate": D(r), "pay_frequency": 1}
                            for d, r in rates]}


def dept(i, name, start, end=None):
    return {"department_id": i, "department_name": name, "group_name": "G", "shift_id": 1,
            "shift_name": "Day", "start_date": start, "end_date": end}


def test_compensation_uses_latest_rates_with_ties(spark):
    emps = [employee(1, [(T(2020, 1, 1), 5), (T(2022, 1, 1), 10)], [dept(1, "Ops", T(2020, 1, 1))]),
            employee(2, [(T(2021, 1, 1), 20)], [dept(1, "Ops", T(2020, 1, 1))]),
            employee(3, [(T(2021, 1, 1), 30), (T(2021, 1, 1), 40)], [])]
    root = make_root(spark, {"employee_master": emps})
    rows = {r.department_name: r for r in hr.compensation_by_department(spark, root).collect()}
    assert rows["Ops"].employee_count == 2
    assert rows["Ops"].stddev_rate == pytest.approx(7.0711, abs=1e-4)
    assert rows[None].employee_count == 2 and rows[None].rate_range == D(10)


def test_transfers_and_matrix(spark):
    hist = [dept(1, "Ops", T(2020, 1, 1), T(2021, 1, 1)), dept(2, "Lab", T(2021, 1, 1)),
            dept(2, "Lab", T(2019, 1, 1), T(2019, 6, 1))]
    root = make_root(spark, {"employee_master": [employee(1, [(T(2020, 1, 1), 1)], hist),
                                                 employee(2, [(T(2020, 1, 1), 1)], [])]})
    t = hr.employee_transfers(spark, root).collect()
    assert [(r.employee_id, r.assignments, r.transfers) for r in t] == [(1, 3, 2)]
    m = {(r.from_department_id, r.to_department_id): r.moves
         for r in hr.transfer_matrix(spark, root).collect()}
    assert m == {(2, 1): 1, (1, 2): 1}
    assert hr.transfer_matrix(spark, root, since="2020-06-01 00:00:00").count() == 1


def test_approximate_customer_counts_within_five_percent(spark, sf001):
    exact = {(r.order_month, r.territory_id): r for r in registry.sales_by_territory_month(spark, sf001).collect()}
    approx = sales.sales_by_territory_month_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.order_month, r.territory_id)]
        assert (r.order_count, r.total_revenue, r.territory_name) == (e.order_count, e.total_revenue, e.territory_name)
        assert abs(r.unique_customers - e.unique_customers) <= 0.05 * e.unique_customers


def order_line(i, order, pid, qty, total):
    return {"sales_order_id": order, "sales_order_detail_id": i, "order_qty": qty, "product_id": pid,
            "special_offer_id": 1, "unit_price": D(1), "unit_price_discount": D(0), "line_total": D(total),
            "modified_date": T(2024, 1, 1)}


def stock(quantity):
    return [{"location_id": 1, "location_name": "L", "quantity": quantity}]


def period(start, end, cost):
    return {"start_date": start, "end_date": end, "standard_cost": cost}


@pytest.fixture(scope="module")
def stock_root(spark):
    history = [period(T(2024, 1, 1), T(2024, 1, 31), D(3)), period(T(2024, 1, 10), None, D(4)),
               period(None, None, D(90)), period(T(2024, 1, 20), None, None)]
    goods = [dict(product(1, "A", cost=5, history=history, inventory=stock(10)), category_name="Bikes"),
             dict(product(2, "B", cost=7, inventory=stock(10)), category_name="Bikes"),
             product(3, "C", inventory=stock(0)), product(4, "Neither stocked nor sold")]
    return make_root(spark, {
        "product_master": goods,
        "sales_order_header": [header(1, T(2024, 1, 5), 1), header(2, T(2024, 1, 25), 1), header(3, T(2023, 1, 5), 1)],
        "sales_order_detail": [order_line(1, 1, 1, 2, 20), order_line(2, 2, 1, 3, 30), order_line(3, 3, 1, 1, 0),
                               order_line(4, 1, 3, 4, 2), order_line(5, 9, 2, 1, 1), order_line(6, 1, 8, 1, 1)]})


def test_stock_turnover_rolls_up(spark, stock_root):
    rows = {(r.level, r.category_name, r.product_id): (r.units_on_hand, r.units_sold, r.turnover, r.stock_rank)
            for r in production.stock_turnover_rollup(spark, stock_root).collect()}
    assert rows == {
        ("product", "Bikes", 1): (10, 6, 0.6, 1), ("product", "Bikes", 2): (10, 0, 0.0, 2),
        ("product", None, 3): (0, 4, None, 3), ("category", "Bikes", None): (20, 6, 0.3, 1),
        ("category", None, None): (0, 4, None, 2), ("all", None, None): (20, 10, 0.5, 1)}


def test_realised_margin_uses_the_cost_in_force(spark, stock_root):
    rows = {(r.order_month, r.product_id): (r.units, r.revenue, r.cost, r.margin, r.margin_pct)
            for r in production.realised_margin(spark, stock_root).collect()}
    assert rows == {("2024-01", 1): (5, D(50), D(18), D(32), 64.0), ("2023-01", 1): (1, D(0), D(5), D(-5), None),
                    ("2024-01", 3): (4, D(2), D(4), D(-2), -100.0)}


def test_broken_references_are_counted_and_set_aside(spark, stock_root, tmp_path):
    out = str(tmp_path / "broken")
    rows = {(r.child_table, r.child_column): tuple(r)[2:]
            for r in references.referential_audit(spark, stock_root, out).collect()}
    assert len(rows) == 13
    assert rows["sales_order_detail", "sales_order_id"] == ("sales_order_header", 6, 0, 1, 1)
    assert rows["sales_order_detail", "product_id"] == ("product_master", 6, 0, 1, 1)
    assert rows["sales_order_header", "customer_id"] == ("sales_customer", 3, 0, 3, 1)
    assert rows["sales_order_header", "salesperson_id"] == ("employee_master", 3, 3, 0, 0)
    assert rows["work_order", "product_id"] == ("product_master", 0, 0, 0, 0)
    aside = spark.read.parquet(out).filter("child_column = 'sales_order_id'").collect()
    assert [r.value for r in aside] == ["9"] and '"sales_order_detail_id":5' in aside[0].row


def test_relation_catalog_lists_empty_relations(spark, stock_root):
    rows = {r.name: (r.kind, r.row_count) for r in registry.relation_catalog(spark, stock_root).collect()}
    assert len(rows) == 37
    assert rows["product_master"] == ("table", 4) and rows["vw_products_master"] == ("view", 4)
    assert rows["work_order"] == ("table", 0) and rows["vw_sales_order_detail"] == ("view", 4)
