"""Stock handed out in order: open orders served from stock, and sales costed first in, first out.

Both number the units of a product. Running totals are taken per product and
day and shifted by the totals of earlier days, so that the movements of one
product that sells far more than others spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.columns import month_key
from chainring.operators.requirements import NOT_SHIPPED
from chainring.sources.tables import Tables


def with_unit_numbers(rows: DataFrame, time: str, ids: list[str], units: str) -> DataFrame:
    """Add `first_unit` and `end_unit`: a row has the units from the first up to, not including, the end.

    The units of each product_id are numbered from 0 by `time`, then `ids`.
    """
    rows = rows.withColumn("_day", F.date_trunc("day", time))
    earlier = Window.partitionBy("product_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("product_id", "_day").agg(F.sum(units).alias("_n")).select(
        "product_id", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("product_id", "_day").orderBy(time, *ids) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("_before") + F.sum(units).over(within)
    return rows.join(days, ["product_id", "_day"]).withColumn("end_unit", end) \
        .withColumn("first_unit", F.col("end_unit") - F.col(units)).drop("_day", "_before")


def open_order_allocation(spark: SparkSession, root: str) -> DataFrame:
    """What each line of an open order gets from the stock on hand, earliest due date first.

    `order_ready` tells whether all lines of the order are served in full.
    """
    t = Tables(spark, root)
    orders = t.sales_order_header.filter(F.col("status").isin(*NOT_SHIPPED)).select("sales_order_id", "due_date")
    lines = t.sales_order_detail.select("sales_order_id", "sales_order_detail_id", "product_id", "order_qty") \
        .join(orders, "sales_order_id").withColumn("_wanted", F.greatest("order_qty", F.lit(0)).cast("long"))
    on_hand = F.aggregate("inventory", F.lit(0).cast("long"),
                          lambda total, place: total + F.coalesce(place["quantity"], F.lit(0)))
    stock = t.product_master.select("product_id", F.greatest(on_hand, F.lit(0)).alias("_stock"))
    served = with_unit_numbers(lines, "due_date", ["sales_order_id", "sales_order_detail_id"], "_wanted") \
        .join(stock, "product_id", "left").withColumn("_stock", F.coalesce("_stock", F.lit(0))) \
        .withColumn("allocated_qty", F.least("end_unit", "_stock") - F.least("first_unit", "_stock")) \
        .withColumn("short_qty", F.col("_wanted") - F.col("allocated_qty"))
    whole = Window.partitionBy("sales_order_id")
    return served.select("sales_order_id", "sales_order_detail_id", "product_id", "due_date", "order_qty",
                         "allocated_qty", "short_qty", (F.max("short_qty").over(whole) == 0).alias("order_ready"))


def _movement_type() -> Column:
    return F.upper(F.regexp_replace("transaction_type", r"^\s+|\s+$", ""))


def fifo_cost_of_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product and month, and what just these units cost to buy or make.

    The n-th unit sold costs what the n-th unit received did. The sales of a
    month are one run of units, so receipts meet one row per month, not each
    other's sales.
    """
    t = Tables(spark, root)
    moves = t.transaction_history.dropDuplicates(["transaction_id"]).filter("quantity > 0").select(
        "transaction_id", "product_id", "transaction_date", F.col("quantity").cast("long").alias("quantity"),
        "actual_cost", _movement_type().alias("type"))
    upto = Window.partitionBy("product_id").orderBy("sale_month")
    sold = moves.filter("type = 'S'").groupBy("product_id", month_key("transaction_date").alias("sale_month")) \
        .agg(F.sum("quantity").alias("units_sold")).withColumn("last", F.sum("units_sold").over(upto)) \
        .withColumn("first", F.col("last") - F.col("units_sold"))
    # One row per product: its months, which grow with the calendar only.
    months = sold.groupBy("product_id").agg(F.collect_list(F.struct("sale_month", "first", "last")).alias("months"))
    received = with_unit_numbers(moves.filter("type in ('P', 'W')"), "transaction_date", ["transaction_id"], "quantity")
    met = F.filter("months", lambda m: (m["first"] < F.col("end_unit")) & (m["last"] > F.col("first_unit")))
    units = F.least("end_unit", "m.last") - F.greatest("first_unit", "m.first")
    costs = received.join(months, "product_id").withColumn("m", F.explode(met)) \
        .select("product_id", "m.sale_month", units.alias("units"), "actual_cost") \
        .groupBy("product_id", "sale_month").agg(
            F.sum("units").alias("costed_units"),
            F.sum(F.col("actual_cost") * F.col("units").cast("decimal(18,0)")).alias("cost_of_sales"))
    names = t.product_master.select("product_id", F.col("name").alias("product_name"))
    return sold.join(costs, ["product_id", "sale_month"], "left").join(names, "product_id", "left").select(
        "product_id", "product_name", "sale_month", "units_sold",
        F.coalesce("costed_units", F.lit(0)).cast("long").alias("costed_units"),
        F.coalesce("cost_of_sales", F.lit(0)).cast("decimal(38,4)").alias("cost_of_sales"))
