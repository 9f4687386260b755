"""Customers per range of months against exact distinct counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chainring.operators.customer_reach import (
    customers_in_ranges, distinct_customers_by_period, write_monthly_customers,
)


def exact(orders) -> dict[tuple[str, str], tuple[int, int]]:
    months: dict[str, list] = {}
    for r in orders.select(F.date_format("order_date", "yyyy-MM"), "customer_id").collect():
        months.setdefault(r[0], []).append(r[1])
    return {(a, b): (sum(len(months[m]) for m in months if a <= m <= b),
                     len({c for m in months if a <= m <= b for c in months[m]} - {None}))
            for a in months for b in months if a <= b}


def test_every_range_is_within_five_percent(spark, sf001):
    rows = distinct_customers_by_period(spark, sf001).collect()
    expected = exact(spark.read.parquet(f"{sf001}/sales_order_header.parquet"))
    assert len(rows) == len(expected)
    for r in rows:
        orders, customers = expected[r.from_month, r.to_month]
        assert r.order_count == orders and abs(r.unique_customers - customers) <= 0.05 * customers


def test_a_month_can_be_replaced(spark, tmp_path):
    def orders(*rows):
        return spark.createDataFrame([(dt.datetime(2024, m, 3), c) for m, c in rows],
                                     "order_date timestamp_ntz, customer_id long")

    store = str(tmp_path / "store")
    write_monthly_customers(orders((1, 1), (1, 2), (2, 2), (4, None)), store)
    write_monthly_customers(orders((2, 3), (2, 3), (2, 1)), store)
    found = {(r.from_month[-1], r.to_month[-1]): tuple(r[2:]) for r in customers_in_ranges(spark, store).collect()}
    assert found == {("1", "1"): (2, 2), ("1", "2"): (5, 3), ("1", "4"): (6, 3), ("2", "2"): (3, 2), ("2", "4"): (4, 2),
                     ("4", "4"): (1, 0)}
