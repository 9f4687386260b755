"""Sales analyses: customers, territories, salespeople, channels, categories.

Every analysis takes the session and the source folder plus its parameters and
returns a lazy DataFrame; `*_summary` functions return the one-row summary
that accompanies the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.columns import (
    argmax, argmin, growth_pct, month_key, month_start, next_month_start, ntz, pct, ratio,
    rolling_mean, share_pct, shift_months,
)
from chainring.plans.views import views

DEFAULT_CUSTOMER_ID = 11000000001


def customer_orders(spark: SparkSession, root: str, customer: str | None = None,
                    since: str = "2024-01-01 00:00:00") -> DataFrame:
    """Order count, revenue, mean value and first/last order of one display name.

    Always one row; namesake customers all count. Without `customer`, the name
    of the default customer account is used.
    """
    v = views(spark, root)
    if customer is None:
        name = (v.customer_names().filter(F.col("customer_id") == DEFAULT_CUSTOMER_ID)
                .agg(F.max("customer_name")).scalar())
    else:
        name = F.lit(customer)
    rows = v.t.sales_order_header.filter(F.col("order_date") >= ntz(since)).join(
        v.customer_names().filter(F.col("customer_name") == name), "customer_id", "left_semi")
    return rows.agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_due").alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).select(name.alias("customer_name"), "order_count", "total_revenue",
             ratio("total_revenue", "order_count").alias("avg_order_value"),
             "first_order_date", "last_order_date")


def territory_performance(spark: SparkSession, root: str, since_month: str = "2024-01") -> DataFrame:
    """Revenue, orders, active months and mean monthly revenue per territory."""
    m = views(spark, root).sales_by_territory_month(since_month=since_month)
    return m.groupBy("territory_id", "territory_name").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("order_count").alias("order_count"),
        F.count(F.lit(1)).alias("active_months"),
    ).withColumn("avg_monthly_revenue", ratio("total_revenue", "active_months"))


def territory_performance_summary(spark: SparkSession, root: str,
                                  since_month: str = "2024-01") -> DataFrame:
    rows = territory_performance(spark, root, since_month)
    return rows.agg(
        F.count(F.lit(1)).alias("territory_count"),
        argmax("territory_name", "total_revenue", "territory_id").alias("top_territory"),
        F.sum("total_revenue").alias("company_revenue"))


def quota_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date sales against quota for salespeople with a positive quota."""
    sp = views(spark, root).salesperson_master().filter(F.col("sales_quota") > 0)
    att = pct("sales_ytd", "sales_quota")
    return sp.select("salesperson_id", "salesperson_name", "sales_ytd", "sales_quota",
                     att.alias("attainment_pct"),
                     F.when(att >= 100, "Met").otherwise("Not Met").alias("quota_status"))


def quota_attainment_summary(spark: SparkSession, root: str) -> DataFrame:
    return quota_attainment(spark, root).agg(
        F.count(F.lit(1)).alias("salespeople"),
        F.avg("attainment_pct").alias("mean_attainment_pct"),
        F.count_if(F.col("quota_status") == "Met").alias("met"),
        F.count_if(F.col("quota_status") == "Not Met").alias("not_met"))


def category_revenue(spark: SparkSession, root: str, from_month: str = "2024-01",
                     to_month: str = "2024-12") -> DataFrame:
    """Revenue, units, distinct products and revenue share per product category."""
    # The month range also filters the order dates, so it reaches the scan.
    m = views(spark, root).sales_by_product_month(from_month, to_month)
    m = m.filter(F.col("order_month").between(from_month, to_month))
    agg = m.groupBy("product_category").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_quantity").alias("total_units"),
        F.count_distinct("product_name").alias("product_count"),
        F.count(F.lit(1)).alias("_rows"))
    return agg.select(
        "product_category", "total_revenue", "total_units", "product_count",
        ratio("total_revenue", "_rows").alias("avg_revenue_per_product_month"),
        share_pct("total_revenue").alias("revenue_share_pct"))


def category_revenue_summary(spark: SparkSession, root: str, from_month: str = "2024-01",
                             to_month: str = "2024-12") -> DataFrame:
    rows = category_revenue(spark, root, from_month, to_month)
    return rows.agg(
        F.count(F.lit(1)).alias("category_count"),
        argmax("product_category", "total_revenue").alias("top_category"),
        F.sum("total_revenue").alias("total_revenue"),
        argmax("product_category", "product_count").alias("most_products_category"))


def monthly_sales_trend(spark: SparkSession, root: str, since_month: str = "2022-01",
                        territory_id: int | None = None) -> DataFrame:
    """Monthly revenue and orders with growth and a three-month moving mean.

    The ordered window runs over one row per calendar month, after aggregation,
    so its single partition is bounded by the time span, not the data.
    """
    m = views(spark, root).sales_by_territory_month(since_month=since_month)
    if territory_id is not None:
        m = m.filter(F.col("territory_id") == territory_id)
    monthly = m.groupBy("order_month").agg(F.sum("total_revenue").alias("revenue"),
                                           F.sum("order_count").alias("orders"))
    w = Window.orderBy("order_month")
    return monthly.select("order_month", "revenue", "orders",
                          growth_pct("revenue", w).alias("growth_pct"),
                          rolling_mean("revenue", w).alias("rolling_avg_3"))


def monthly_sales_trend_summary(spark: SparkSession, root: str, since_month: str = "2022-01",
                                territory_id: int | None = None) -> DataFrame:
    rows = monthly_sales_trend(spark, root, since_month, territory_id)
    return rows.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        argmax("order_month", "revenue").alias("best_month"),
        argmin("order_month", "revenue").alias("worst_month"),
        (ratio(F.max_by("revenue", "order_month"), F.min_by("revenue", "order_month"))
         - 1).alias("overall_growth"))


def order_lookup(spark: SparkSession, root: str, customer: str | None = None,
                 territory: str | None = "Pacific Coast",
                 since: str | None = "2025-01-01 00:00:00") -> DataFrame:
    """Sales orders matching an optional customer name, territory name and start date."""
    h = views(spark, root).sales_order_header()
    if customer is not None:
        h = h.filter(F.col("customer_name") == customer)
    if territory is not None:
        h = h.filter(F.col("territory_name") == territory)
    if since is not None:
        h = h.filter(F.col("order_date") >= ntz(since))
    return h.select("sales_order_id", "order_date", "customer_name", "territory_name",
                    "status_name", "total_due")


def order_lookup_summary(spark: SparkSession, root: str, customer: str | None = None,
                         territory: str | None = "Pacific Coast",
                         since: str | None = "2025-01-01 00:00:00") -> DataFrame:
    rows = order_lookup(spark, root, customer, territory, since)
    return rows.agg(F.count(F.lit(1)).alias("orders"),
                    F.sum("total_due").alias("revenue")).withColumn(
        "avg_order_value", ratio("revenue", "orders"))


def revenue_by_territory(spark: SparkSession, root: str, since: str | None = None,
                         n: int | None = None) -> DataFrame:
    """Revenue, orders, mean order value and revenue share per territory name.

    Names join before the aggregation, so a single one by name follows; ids
    without a territory row fall into the null group.
    """
    v = views(spark, root)
    h = v.t.sales_order_header.select("order_date", "territory_id", "total_due")
    if since is not None:
        h = h.filter(F.col("order_date") >= ntz(since))
    names = v.territory_names().select("territory_id", "territory_name")
    agg = h.join(names, "territory_id", "left").groupBy("territory_name").agg(
        F.sum("total_due").alias("total_revenue"), F.count(F.lit(1)).alias("order_count"))
    out = agg.select("territory_name", "total_revenue", "order_count",
                     ratio("total_revenue", "order_count").alias("avg_order_value"),
                     share_pct("total_revenue").alias("revenue_share_pct"))
    if n is not None:
        out = out.orderBy(F.desc("total_revenue"), F.asc_nulls_last("territory_name")).limit(n)
    return out


def revenue_by_territory_summary(spark: SparkSession, root: str, since: str | None = None,
                                 n: int | None = None) -> DataFrame:
    rows = revenue_by_territory(spark, root, since, n)
    return rows.agg(F.count(F.lit(1)).alias("territories"),
                    F.sum("total_revenue").alias("total_revenue"),
                    argmax("territory_name", "total_revenue").alias("top_territory"),
                    F.avg("order_count").alias("mean_orders_per_territory"))


def product_sales(spark: SparkSession, root: str, category: str | None = None,
                  n: int | None = None) -> DataFrame:
    """Units and revenue per product, optionally in one category or the top n."""
    d = views(spark, root).sales_order_detail()
    if category is not None:
        d = d.filter(F.col("product_category") == category)
    out = d.groupBy("product_id", "product_name", "product_category").agg(
        F.sum("order_qty").cast("bigint").alias("total_quantity"),
        F.sum("line_total").alias("total_revenue"))
    if n is not None:
        out = out.orderBy(F.desc("total_revenue"), F.asc("product_id")).limit(n)
    return out


def territory_timeline(spark: SparkSession, root: str, since_month: str = "2024-01") -> DataFrame:
    """Revenue and orders by month and territory since a month, in time order."""
    m = views(spark, root).sales_by_territory_month(since_month=since_month)
    return m.select("order_month", "territory_id", "territory_name", "total_revenue",
                    "order_count").orderBy("order_month", F.asc_nulls_first("territory_id"))


def top_customers(spark: SparkSession, root: str, year: int = 2024, n: int = 10) -> DataFrame:
    """The n display names with the highest revenue in a calendar year.

    Revenue is summed per customer id first, then per display name (namesakes
    merge; orders without a customer row form the null group).
    """
    v = views(spark, root)
    h = v.t.sales_order_header.filter(
        (F.col("order_date") >= ntz(f"{year}-01-01 00:00:00"))
        & (F.col("order_date") < ntz(f"{year + 1}-01-01 00:00:00")))
    by_id = h.groupBy("customer_id").agg(F.sum("total_due").alias("revenue"),
                                         F.count(F.lit(1)).alias("orders"))
    named = by_id.join(v.customer_names(), "customer_id", "left")
    return (named.groupBy("customer_name")
            .agg(F.sum("revenue").cast("decimal(29,4)").alias("total_revenue"),
                 F.sum("orders").alias("order_count"))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last("customer_name")).limit(n))


def territory_yoy_growth(spark: SparkSession, root: str, year: int = 2025, n: int = 5) -> DataFrame:
    """Territories with the fastest revenue growth against the previous year."""
    v = views(spark, root)
    h = v.t.sales_order_header.filter(
        (F.col("order_date") >= ntz(f"{year - 1}-01-01 00:00:00"))
        & (F.col("order_date") < ntz(f"{year + 1}-01-01 00:00:00"))).join(
        v.territory_names(), "territory_id", "left")
    cur = F.year("order_date") == year
    agg = h.groupBy("territory_name").agg(
        F.coalesce(F.sum(F.when(cur, F.col("total_due"))), F.lit(0))
        .cast("decimal(29,4)").alias("revenue_current"),
        F.coalesce(F.sum(F.when(~cur, F.col("total_due"))), F.lit(0))
        .cast("decimal(29,4)").alias("revenue_previous"))
    out = agg.withColumn("growth_pct", (ratio("revenue_current", "revenue_previous") - 1) * 100)
    return out.orderBy(F.desc_nulls_last("growth_pct"),
                       F.asc_nulls_last("territory_name")).limit(n)


def declining_customers(spark: SparkSession, root: str, as_of: str = "2026-01-01 00:00:00",
                        months: int = 6) -> DataFrame:
    """Customers with fewer orders in the latest period than in the one before."""
    mid, start = shift_months(as_of, -months), shift_months(as_of, -2 * months)
    h = views(spark, root).t.sales_order_header.filter(
        (F.col("order_date") >= ntz(start)) & (F.col("order_date") < ntz(as_of)))
    recent = F.col("order_date") >= ntz(mid)
    agg = h.groupBy("customer_id").agg(F.count_if(~recent).alias("prior_orders"),
                                       F.count_if(recent).alias("recent_orders"))
    agg = agg.withColumn("order_change", F.col("recent_orders") - F.col("prior_orders"))
    names = views(spark, root).customer_names()
    return (agg.filter(F.col("order_change") < 0).join(names, "customer_id", "left")
            .select("customer_id", "customer_name", "prior_orders", "recent_orders",
                    "order_change"))


def salesperson_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Shipped orders and their revenue per salesperson."""
    v = views(spark, root)
    shipped = v.t.sales_order_header.filter(
        (F.col("status") == 5) & F.col("salesperson_id").isNotNull())
    sums = shipped.groupBy("salesperson_id").agg(
        F.count(F.lit(1)).alias("shipped_orders"), F.sum("total_due").alias("shipped_revenue"))
    return sums.join(v.salesperson_names(), "salesperson_id", "left").select(
        "salesperson_id", "salesperson_name", "shipped_orders", "shipped_revenue",
    ).withColumn("avg_shipped_value", ratio("shipped_revenue", "shipped_orders"))


def channel_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and mean order value of online against offline orders."""
    return views(spark, root).t.sales_order_header.groupBy("online_order_flag").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_due").alias("total_revenue"),
    ).withColumn("avg_order_value", ratio("total_revenue", "order_count"))


def customer_patterns(spark: SparkSession, root: str, min_revenue: float = 0) -> DataFrame:
    """First order, orders, revenue and mean value per customer above a threshold."""
    v = views(spark, root)
    agg = v.t.sales_order_header.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_due").alias("total_revenue"))
    agg = agg.filter(F.col("total_revenue") > F.lit(min_revenue))
    return (agg.join(v.customer_names(), "customer_id", "left")
            .select("customer_id", "customer_name", "first_order_date", "order_count",
                    "total_revenue",
                    ratio("total_revenue", "order_count").alias("avg_order_value")))


def sales_by_territory_month_approx(spark: SparkSession, root: str) -> DataFrame:
    """Monthly territory sales with HyperLogLog distinct-customer counts.

    Counts, revenue and means stay exact; only unique_customers is estimated
    (relative standard deviation 1%), which keeps the aggregation single-pass
    and its per-group state fixed in size on the full order history.
    """
    return views(spark, root).sales_by_territory_month(approx_customers=True)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance.

    Lines are reduced to distinct products per order first. An order then gives
    as many rows as it has product pairs, which are counted map-side.
    """
    v = views(spark, root)
    bought = v.sales_order_detail().select("sales_order_id", "product_id").distinct()
    other = bought.withColumnRenamed("product_id", "other_product_id")
    pairs = bought.join(other, "sales_order_id").filter("product_id < other_product_id").groupBy(
        "product_id", "other_product_id").agg(F.count(F.lit(1)).alias("order_count"))
    products = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders")).join(
        v.product_names().select("product_id", "product_name"), "product_id")
    others = products.select(*[F.col(c).alias(f"other_{c}") for c in products.columns])
    orders = bought.agg(F.count_distinct("sales_order_id")).scalar()
    chance = F.col("_orders").cast("double") * F.col("other__orders")
    return pairs.join(products, "product_id").join(others, "other_product_id").select(
        "product_id", "other_product_id", "product_name", "other_product_name", "order_count",
        (F.col("order_count") * orders / chance).alias("lift"))


def revenue_forecast(spark: SparkSession, root: str, from_month: str = "2025-07", horizon: int = 6) -> DataFrame:
    """Forecast revenue per territory and month, beside the actual and the year-ago revenue.

    The forecast is the territory's mean month of the year before `from_month`
    (or since its first order), moved half the way to the company's seasonal
    pattern of that year. All sums come from one aggregation per territory.
    """
    start = dt.datetime.strptime(from_month, "%Y-%m")
    months = [shift_months(start, k) for k in range(horizon)]
    date, before = F.col("order_date"), F.col("order_date") < ntz(start)

    def revenue(first: dt.datetime, count: int = 1, only=F.lit(True)):
        inside = (date >= ntz(first)) & (date < ntz(shift_months(first, count))) & only
        return F.coalesce(F.sum(F.when(inside, F.col("total_due"))), F.lit(0)).cast("decimal(29,4)")

    rows = views(spark, root).t.sales_order_header.groupBy("territory_id").agg(
        F.min("order_date").alias("_first"), revenue(shift_months(start, -12), 12).alias("_year"),
        F.array(*[F.struct(F.lit(f"{m:%Y-%m}").alias("forecast_month"), revenue(m).alias("actual_revenue"),
                           revenue(shift_months(m, -12)).alias("year_ago_revenue"),
                           # The latest year before the forecast that holds this calendar month.
                           revenue(shift_months(start, k % 12 - 12), only=before).alias("_season"))
                  for k, m in enumerate(months)]).alias("_months"))
    rows = rows.filter(F.col("_first") < ntz(start)).withColumn("_active", F.least(F.lit(12), (
        start.year * 12 + start.month - F.year("_first") * 12 - F.month("_first"))))
    company = Window.partitionBy("forecast_month")
    season = F.coalesce(ratio(F.sum("_season").over(company), F.sum("_year").over(company)) * 12, F.lit(1.0))
    level = F.col("_year").cast("double") / F.col("_active")
    return rows.select("territory_id", "_year", "_active", F.inline("_months")).select(
        "territory_id", "forecast_month", F.greatest(level * (1 + season) / 2, F.lit(0.0)).alias("forecast_revenue"),
        "actual_revenue", "year_ago_revenue")


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers by the month of their first order: who came back in later months, and revenue so far.

    Orders are summed per customer and month before anything else, so a
    customer with very many orders has a row per month like any other.
    """
    monthly = views(spark, root).t.sales_order_header.groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("total_due").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    rows = monthly.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(29,4)").alias("revenue"))
    cohort = Window.partitionBy("cohort")
    rows = rows.withColumn("cohort_size", F.max(F.when(
        F.col("month") == F.col("cohort"), F.col("active_customers"))).over(cohort))
    return rows.select(
        month_key("cohort").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_size", "active_customers",
        pct("active_customers", "cohort_size").alias("retention_pct"), "revenue",
        ratio(F.sum("revenue").over(cohort.orderBy("month")), "cohort_size").alias("lifetime_value"))
