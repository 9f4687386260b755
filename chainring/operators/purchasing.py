"""Purchasing analyses: pending orders, vendor quality, spend, lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.columns import (
    argmax, argmin, days_between, growth_pct, ntz, pct, ratio, rolling_mean, share_pct,
)
from chainring.plans.views import views

SPEND_COLUMNS = ("total_spend", "header_spend")


def _spend(spend_col: str):
    if spend_col not in SPEND_COLUMNS:
        raise ValueError(f"spend column must be one of {SPEND_COLUMNS}")
    return F.col(spend_col)


def _pending(spark, root, since):
    return views(spark, root).purchase_order_header().filter(
        (F.col("status") == 1) & (F.col("order_date") >= ntz(since)))


def pending_purchase_orders(spark: SparkSession, root: str, since: str = "2022-01-01 00:00:00",
                            as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Pending orders per vendor: count, value, age of the oldest, rating and preference."""
    v = views(spark, root)
    agg = _pending(spark, root, since).groupBy("vendor_id", "vendor_name").agg(
        F.count(F.lit(1)).alias("pending_count"),
        F.sum("total_due").alias("pending_amount"),
        F.min("order_date").alias("_oldest"))
    vend = v.vendors_master().select("vendor_id", "credit_rating", "preferred_vendor")
    return agg.join(vend, "vendor_id", "left").select(
        "vendor_id", "vendor_name", "pending_count", "pending_amount",
        ratio("pending_amount", "pending_count").alias("avg_pending_value"),
        days_between(ntz(as_of), "_oldest").alias("oldest_age_days"),
        "credit_rating", "preferred_vendor")


def pending_purchase_orders_summary(spark: SparkSession, root: str,
                                    since: str = "2022-01-01 00:00:00",
                                    as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    rows = pending_purchase_orders(spark, root, since, as_of)
    return rows.agg(F.sum("pending_count").alias("orders"),
                    F.sum("pending_amount").alias("total_value"),
                    F.count(F.lit(1)).alias("vendors"),
                    F.max("oldest_age_days").alias("oldest_age_days"),
                    argmax("vendor_name", "pending_count", "vendor_id").alias("top_vendor"))


def _vendor_totals(spark, root, since_month, spend_col):
    m = views(spark, root).procurement_by_vendor(since_month)
    agg = m.groupBy("vendor_id", "vendor_name").agg(
        F.sum("total_quantity").alias("total_ordered"),
        F.sum("total_received").alias("total_received"),
        F.sum("total_rejected").alias("total_rejected"),
        F.sum(_spend(spend_col)).alias("total_spend"),
        F.sum("po_count").alias("po_count"))
    return agg.select("vendor_id", "vendor_name", "total_ordered", "total_received",
                      "total_rejected",
                      pct("total_rejected", "total_received").alias("rejection_rate_pct"),
                      pct("total_received", "total_ordered").alias("fill_rate_pct"),
                      "total_spend", "po_count")


def vendor_quality(spark: SparkSession, root: str, since_month: str = "2022-01",
                   max_reject: float = 5, min_fill: float = 95,
                   spend_col: str = "total_spend") -> DataFrame:
    """Vendors whose rejection rate or fill rate breaches a limit."""
    t = _vendor_totals(spark, root, since_month, spend_col)
    return t.filter((F.col("rejection_rate_pct") > max_reject)
                    | (F.col("fill_rate_pct") < min_fill))


def vendor_quality_summary(spark: SparkSession, root: str, since_month: str = "2022-01",
                           max_reject: float = 5, min_fill: float = 95,
                           spend_col: str = "total_spend") -> DataFrame:
    t = _vendor_totals(spark, root, since_month, spend_col)
    breach = (F.col("rejection_rate_pct") > max_reject) | (F.col("fill_rate_pct") < min_fill)
    return t.agg(F.count(F.lit(1)).alias("vendors_evaluated"),
                 F.count_if(F.coalesce(breach, F.lit(False))).alias("vendors_with_issues"),
                 F.avg("rejection_rate_pct").alias("mean_rejection_rate_pct"),
                 argmax("vendor_name", "rejection_rate_pct", "vendor_id").alias("worst_vendor"),
                 F.sum("total_rejected").alias("rejected_units"))


def _vendor_spend(spark, root, spend_col):
    m = views(spark, root).procurement_by_vendor()
    agg = m.groupBy("vendor_id", "vendor_name").agg(
        F.sum(_spend(spend_col)).alias("total_spend"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("po_count").alias("po_count"))
    return agg.select("vendor_id", "vendor_name", "total_spend", "active_months", "po_count",
                      ratio("total_spend", "active_months").alias("avg_monthly_spend"),
                      share_pct("total_spend").alias("share_pct"))


def spend_concentration(spark: SparkSession, root: str, n: int = 20,
                        spend_col: str = "total_spend") -> DataFrame:
    """The n vendors with the largest spend, with share and cumulative share.

    The top n are taken with a distributed ordered limit first; ranking and
    the running share then run over those n rows only.
    """
    top = _vendor_spend(spark, root, spend_col).orderBy(
        F.desc("total_spend"), "vendor_id").limit(n)
    w = Window.orderBy(F.desc("total_spend"), "vendor_id")
    return top.select(
        F.row_number().over(w).alias("spend_rank"), "vendor_id", "vendor_name", "total_spend",
        "active_months", "po_count", "avg_monthly_spend", "share_pct",
        F.sum("share_pct").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("cumulative_share_pct"))


def spend_concentration_summary(spark: SparkSession, root: str,
                                spend_col: str = "total_spend") -> DataFrame:
    s = _vendor_spend(spark, root, spend_col)
    top3 = s.orderBy(F.desc("total_spend"), "vendor_id").limit(3).agg(
        F.sum("share_pct")).scalar()
    return s.agg(F.sum("total_spend").alias("total_spend"),
                 argmax("vendor_name", "total_spend", "vendor_id").alias("top_vendor"),
                 F.max("share_pct").alias("top_vendor_share_pct"),
                 F.avg(F.col("total_spend").cast("double")).alias("mean_spend_per_vendor"),
                 ).withColumn("top3_share_pct", top3)


def procurement_trend(spark: SparkSession, root: str, since_month: str = "2022-01",
                      swing: float = 20, spend_col: str = "total_spend") -> DataFrame:
    """Monthly spend with growth, three-month mean, deviation and volatile flags."""
    m = views(spark, root).purchase_trends_monthly(since_month)
    m = m.select("order_month", _spend(spend_col).alias("total_spend"), "po_count")
    w = Window.orderBy("order_month")
    out = m.select("order_month", "total_spend", "po_count",
                   growth_pct("total_spend", w).alias("growth_pct"),
                   rolling_mean("total_spend", w).alias("rolling_avg_3"))
    return out.select(
        "*", pct(F.col("total_spend").cast("double") - F.col("rolling_avg_3"), "rolling_avg_3")
        .alias("deviation_pct"),
        F.coalesce(F.abs("growth_pct") > swing, F.lit(False)).alias("volatile"))


def procurement_trend_summary(spark: SparkSession, root: str, since_month: str = "2022-01",
                              swing: float = 20, spend_col: str = "total_spend") -> DataFrame:
    rows = procurement_trend(spark, root, since_month, swing, spend_col)
    return rows.agg(F.count(F.lit(1)).alias("months"),
                    F.sum("total_spend").alias("total_spend"),
                    F.avg(F.col("total_spend").cast("double")).alias("mean_spend"),
                    argmax("order_month", "total_spend").alias("highest_month"),
                    argmin("order_month", "total_spend").alias("lowest_month"),
                    (ratio(F.max_by("total_spend", "order_month"),
                           F.min_by("total_spend", "order_month")) - 1).alias("overall_growth"),
                    F.count_if("volatile").alias("volatile_months"))


DEFAULT_VENDORS = (8000000001, 8000000002, 8000000003)


def _chosen_monthly(spark, root, vendor_ids, spend_col):
    return views(spark, root).procurement_by_vendor().filter(
        F.col("vendor_id").isin(list(vendor_ids))).select(
        "vendor_id", "vendor_name", "order_month", _spend(spend_col).alias("spend"),
        "po_count", "header_spend")


def compare_vendors(spark: SparkSession, root: str, vendor_ids=DEFAULT_VENDORS,
                    spend_col: str = "total_spend") -> DataFrame:
    """Monthly-spend statistics of chosen vendors (months without orders are absent)."""
    m = _chosen_monthly(spark, root, vendor_ids, spend_col)
    agg = m.groupBy("vendor_id", "vendor_name").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.col("spend").cast("double")).alias("mean_monthly_spend"),
        F.stddev_samp(F.col("spend").cast("double")).alias("stddev_monthly_spend"),
        F.min("spend").cast("decimal(38,4)").alias("min_monthly_spend"),
        F.max("spend").cast("decimal(38,4)").alias("max_monthly_spend"))
    return agg.withColumn("variation_coefficient",
                          ratio("stddev_monthly_spend", "mean_monthly_spend"))


def compare_vendors_pivot(spark: SparkSession, root: str, vendor_ids=DEFAULT_VENDORS,
                          spend_col: str = "total_spend") -> DataFrame:
    """Side table: monthly spend with one column per chosen vendor id."""
    m = _chosen_monthly(spark, root, vendor_ids, spend_col)
    return (m.groupBy("order_month").pivot("vendor_id", list(vendor_ids))
            .agg(F.sum("spend")).orderBy("order_month"))


def compare_vendors_summary(spark: SparkSession, root: str, vendor_ids=DEFAULT_VENDORS,
                            spend_col: str = "total_spend") -> DataFrame:
    stats = compare_vendors(spark, root, vendor_ids, spend_col)
    m = _chosen_monthly(spark, root, vendor_ids, spend_col)
    order_value = m.groupBy("vendor_id", "vendor_name").agg(
        ratio(F.sum("header_spend"), F.sum("po_count")).alias("mean_order_value"))
    months = m.agg(F.count_distinct("order_month")).scalar()
    preferred = order_value.agg(argmin("vendor_name", "mean_order_value", "vendor_id")).scalar()
    return stats.agg(
        F.count(F.lit(1)).alias("vendors"),
        argmin("vendor_name", "variation_coefficient", "vendor_id").alias("most_consistent"),
        argmax("vendor_name", "variation_coefficient", "vendor_id").alias("least_consistent"),
    ).select("vendors", months.alias("months"), "most_consistent", "least_consistent",
             preferred.alias("preferred_vendor"))


def vendor_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean order-to-shipment days per vendor and year, and the change from the prior year."""
    h = views(spark, root).purchase_order_header().filter(F.col("ship_date").isNotNull())
    agg = h.groupBy(
        "vendor_id", F.year("order_date").alias("order_year"), "vendor_name").agg(
        F.count(F.lit(1)).alias("po_count"),
        F.avg(days_between("ship_date", "order_date")).alias("avg_lead_days"))
    w = Window.partitionBy("vendor_id").orderBy("order_year")
    return agg.withColumn("change_days",
                          F.col("avg_lead_days") - F.lag("avg_lead_days").over(w))


def late_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Share of purchase-order lines shipped after their due date, and mean delay.

    Each order's ship date (the latest over its lines) is a partial aggregation
    per order joined back to the lines, so an order with a huge number of lines
    is never gathered in one task.
    """
    v = views(spark, root)
    lines = v.t.purchase_order_line
    ships = (lines.groupBy("purchase_order_id").agg(F.max("ship_date").alias("order_ship"))
             .filter(F.col("order_ship").isNotNull()))
    prod = v.product_names().select("product_id")
    lines = lines.join(prod, "product_id", "left_semi").join(ships, "purchase_order_id", "inner")
    late = F.col("order_ship") > F.col("due_date")
    agg = lines.groupBy("vendor_id", "vendor_name").agg(
        F.count(F.lit(1)).alias("shipped_lines"),
        F.count_if(late).alias("late_lines"),
        F.avg(F.when(late, days_between("order_ship", "due_date"))).alias("avg_delay_days"))
    return agg.select("vendor_id", "vendor_name", "shipped_lines", "late_lines",
                      pct("late_lines", "shipped_lines").alias("late_share_pct"),
                      "avg_delay_days")


def vendor_spend_growth(spark: SparkSession, root: str, spend_col: str = "total_spend") -> DataFrame:
    """Spend growth between each vendor's successive active months."""
    m = views(spark, root).procurement_by_vendor().select(
        "vendor_id", "order_month", _spend(spend_col).alias("spend"))
    w = Window.partitionBy("vendor_id").orderBy("order_month")
    return m.withColumn("growth_pct", growth_pct("spend", w))


def vendor_delivery_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of order-to-shipment days per vendor, steadiest first."""
    h = views(spark, root).purchase_order_header().filter(F.col("ship_date").isNotNull())
    d = days_between("ship_date", "order_date")
    agg = h.groupBy("vendor_id", "vendor_name").agg(
        F.count(F.lit(1)).alias("po_count"),
        F.avg(d).alias("avg_lead_days"), F.stddev_samp(d).alias("stddev_lead_days"))
    # Equal spreads computed in floating point can differ in the last bits;
    # ranking on the spread rounded to 1e-9 days lets such ties fall to the id.
    w = Window.orderBy(F.asc_nulls_last(F.round("stddev_lead_days", 9)), "vendor_id")
    return agg.withColumn("consistency_rank", F.row_number().over(w))


def open_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Count and value of pending and approved orders per status, plus a total row."""
    h = views(spark, root).purchase_order_header().filter(F.col("status").isin(1, 2))
    out = h.rollup("status_name").agg(F.count(F.lit(1)).alias("po_count"),
                                      F.sum("total_due").alias("total_value"))
    return out.select("status_name", "po_count", "total_value")


def vendor_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean price of each product at each vendor, and what the cheapest vendor would have saved."""
    t = views(spark, root).t
    names = t.product_master.select("product_id", F.col("name").alias("product_name"))
    bought = t.purchase_order_line.groupBy("product_id", "vendor_id", "vendor_name").agg(
        F.sum("order_qty").alias("units"), F.sum("line_total").cast("decimal(29,4)").alias("spend")) \
        .withColumn("mean_price", ratio("spend", "units")) \
        .withColumn("lowest_price", F.min("mean_price").over(Window.partitionBy("product_id")))
    return bought.join(names, "product_id", "left").select(
        "product_id", "vendor_id", "product_name", "vendor_name", "units", "spend", "mean_price", "lowest_price",
        (F.col("units") * (F.col("mean_price") - F.col("lowest_price"))).alias("potential_saving"))
