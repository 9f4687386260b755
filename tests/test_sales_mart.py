"""The stored monthly sales table, the revenue forecast and the lift of product pairs."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from chainring.operators import sales
from chainring.operators.sales_mart import read_sales_mart, refresh_sales_mart
from chainring.streaming import session_log
from tests.helpers import assert_same_rows, make_root
from tests.test_analyses import header, order_line, product

T = dt.datetime


@pytest.fixture(scope="module")
def orders(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "sales_order_header.parquet"))


def _computed(orders):
    return orders.groupBy(F.date_format("order_date", "yyyy-MM"), "territory_id").agg(
        F.count("*"), F.sum("total_due")).collect()


def test_refreshes_may_be_repeated_split_and_cut_short(spark, orders, tmp_path):
    store, cut = str(tmp_path / "mart"), "2025-10-01"
    earlier = orders.filter(f"order_date < '{cut}'").withColumn("total_due", F.col("subtotal"))
    refresh_sales_mart(spark, store, earlier)
    late = orders.filter(f"order_date >= '{cut}'")
    first, second = late.filter("sales_order_id % 2 = 0"), late.filter("sales_order_id % 2 = 1")
    refresh_sales_mart(spark, store, second)
    # A version without its success marker: the run that wrote it was stopped.
    for part in ("orders", "sums"):
        shutil.copytree(f"{store}/{part}/batch=1", f"{store}/{part}/batch=2")
    os.remove(f"{store}/sums/batch=2/_SUCCESS")
    refresh_sales_mart(spark, store, first)
    again = refresh_sales_mart(spark, store, late).collect()
    assert all(r.order_count_before == r.order_count_after for r in again)
    assert_same_rows(read_sales_mart(spark, store).collect(), _computed(
        earlier.unionByName(late)))


def test_refresh_reports_changed_months_only(spark, tmp_path):
    store = str(tmp_path / "mart")
    root = make_root(spark, {"sales_order_header": [
        header(1, T(2024, 1, 3), 10), header(2, T(2024, 2, 3), 20, territory=None),
        header(3, T(2024, 2, 4), 5), header(4, T(2024, 2, 5), 7, territory=None)]})
    now = spark.read.parquet(f"{root}/sales_order_header.parquet")
    old = now.filter("sales_order_id < 4").withColumn("total_due", F.lit(1).cast("decimal(19,4)"))
    refresh_sales_mart(spark, store, old)
    rows = refresh_sales_mart(spark, store, now.filter("sales_order_id in (2, 4)")).collect()
    assert [tuple(r) for r in rows] == [("2024-02", None, 1, 2, D(1), D(27))]
    mart = {(r.order_month, r.territory_id): r.revenue for r in read_sales_mart(spark, store).collect()}
    assert mart == {("2024-01", 1): D(1), ("2024-02", None): D(27), ("2024-02", 1): D(1)}
    # An order that moves to another territory leaves no empty sum behind.
    moved = now.filter("sales_order_id = 3").withColumn("territory_id", F.lit(2).cast("long"))
    rows = refresh_sales_mart(spark, store, moved).collect()
    assert [tuple(r) for r in rows] == [("2024-02", 2, 0, 1, D(0), D(5))]
    assert {(r.order_month, r.territory_id) for r in read_sales_mart(spark, store).collect()} == {
        ("2024-01", 1), ("2024-02", None), ("2024-02", 2)}


def test_many_refreshes_are_merged(spark, orders, tmp_path, monkeypatch):
    monkeypatch.setattr(session_log, "MERGED_BATCHES", 2)
    store = str(tmp_path / "mart")
    for part in orders.randomSplit([1.0] * 4, seed=3):
        refresh_sales_mart(spark, store, part)
    refresh_sales_mart(spark, store, orders.filter("sales_order_id % 3 = 0"))
    assert [os.path.basename(t) for t in session_log.state_tables(spark, f"{store}/orders")] == ["merged-4=0", "batch=4"]
    assert_same_rows(read_sales_mart(spark, store).collect(), _computed(orders))


def test_forecast_beats_last_year_and_ignores_later_orders(spark, sf001, orders, tmp_path):
    rows = sales.revenue_forecast(spark, sf001).collect()
    error = {c: sum(abs(float(r[c]) - float(r.actual_revenue)) for r in rows)
             for c in ("forecast_revenue", "year_ago_revenue")}
    assert error["forecast_revenue"] <= error["year_ago_revenue"]
    assert all(r.forecast_revenue >= 0 for r in rows)
    for name, kept in (("all", orders), ("cut", orders.filter("order_date < '2024-11-01'"))):
        kept.write.parquet(f"{tmp_path}/{name}/sales_order_header.parquet")
    # Fourteen months, so that some year-ago months lie in the forecast itself.
    every, cut = ([(r.territory_id, r.forecast_month, r.forecast_revenue) for r in sales.revenue_forecast(
        spark, f"{tmp_path}/{name}", "2024-11", 14).orderBy("territory_id", "forecast_month").collect()]
        for name in ("all", "cut"))
    assert every == [(t, m, pytest.approx(v)) for t, m, v in cut]
    assert len(every) % 14 == 0


def test_lift_of_a_pair(spark):
    # Ten made-up orders: 4 hold product 1, 5 hold product 2, 3 hold both, one of them on two lines.
    held = {1: (1, 2, 2), 2: (1, 2), 3: (1, 2), 4: (1,), 5: (2,), 6: (2,), **{o: (3,) for o in range(7, 11)}}
    lines = [order_line(10 * o + n, o, p, 1, 1) for o, ps in held.items() for n, p in enumerate(ps)]
    root = make_root(spark, {"sales_order_detail": lines, "product_master": [product(p, f"P{p}") for p in (1, 2, 3)],
                             "sales_order_header": [header(o, T(2024, 1, 1), 1) for o in held]})
    rows = sales.products_bought_together(spark, root).collect()
    assert [tuple(r) for r in rows] == [(1, 2, "P1", "P2", 3, pytest.approx(1.5))]
