"""Distinct customers over any range of months, from one stored summary per month.

Distinct counts don't add up over months, but HyperLogLog sketches do merge. A
month's sketch takes some kilobytes however many orders it had, so a range of
any length is answered without reading an order again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.columns import month_key
from chainring.session import scratch_path
from chainring.sources.tables import Tables

#: Binary logarithm of a sketch's registers: a standard error of 0.8 %.
SKETCH_BITS = 14


def write_monthly_customers(orders: DataFrame, store: str) -> None:
    """Store order count and customer sketch of every month in `orders` (order_date, customer_id).

    Months that are stored already are replaced, others stay as they are.
    """
    orders.filter("order_date is not null").groupBy(month_key("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(store)


def customers_in_ranges(spark: SparkSession, store: str) -> DataFrame:
    """Orders and distinct customers of each range of stored months, both ends included."""
    months = spark.read.schema("order_count long, customers binary, order_month string").parquet(store)
    starts = months.select(F.col("order_month").alias("from_month"))
    # One row per range, far fewer than orders: months grow with the calendar only.
    ranges = months.join(starts, F.col("order_month") >= F.col("from_month"))
    upto = Window.partitionBy("from_month").orderBy("order_month")
    return ranges.select(
        "from_month", F.col("order_month").alias("to_month"), F.sum("order_count").over(upto).alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(upto)).alias("unique_customers"))


def distinct_customers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of all months of `sales_order_header`, and every range answered from them."""
    store = scratch_path(spark, f"monthly-customers-{uuid.uuid4().hex}")
    write_monthly_customers(Tables(spark, root).sales_order_header, store)
    return customers_in_ranges(spark, store)
