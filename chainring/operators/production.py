"""Production analyses: inventory, work orders, scrap, costs and bills of materials."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.columns import (
    argmax, days_between, growth_pct, month_key, ntz, pct, ratio, share_pct,
)
from chainring.plans.views import views
from chainring.session import checkpoint_dir, scratch_path


def low_inventory(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Stock rows of active products below a threshold, with their value.

    Inventory is nested in the product row, so no join is needed.
    """
    p = views(spark, root).t.product_master.filter(F.col("discontinued_date").isNull())
    inv = p.select("product_id", F.col("name").alias("product_name"),
                   F.col("category_name").alias("product_category"), "list_price",
                   F.inline("inventory"))
    return inv.filter(F.col("quantity") < threshold).select(
        "product_id", "location_id", "product_name", "product_category", "location_name",
        "quantity", "list_price", (F.col("quantity") * F.col("list_price")).alias("stock_value"))


def low_inventory_summary(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    rows = low_inventory(spark, root, threshold)
    return rows.agg(F.count(F.lit(1)).alias("items"),
                    F.count_distinct("location_id").alias("locations"),
                    F.sum("stock_value").alias("value_at_risk"),
                    F.mode("product_category", deterministic=True).alias("most_affected_category"))


def _profit_candidates(spark: SparkSession, root: str) -> DataFrame:
    p = views(spark, root).t.product_master.filter(
        (F.col("list_price") > 0) & (F.col("standard_cost") > 0))
    margin = F.col("list_price") - F.col("standard_cost")
    return p.select("product_id", F.col("name").alias("product_name"), "standard_cost",
                    "list_price", margin.alias("margin"),
                    pct(margin, "list_price").alias("margin_pct"))


def product_profitability(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """The n products with the largest unit margin (one row per product)."""
    return _profit_candidates(spark, root).orderBy(F.desc("margin"), "product_id").limit(n)


def product_profitability_summary(spark: SparkSession, root: str) -> DataFrame:
    c = _profit_candidates(spark, root)
    return c.agg(argmax("product_name", "margin", "product_id").alias("top_product"),
                 F.max("margin").alias("highest_margin"),
                 F.avg(F.col("margin").cast("double")).alias("mean_margin"),
                 F.count(F.lit(1)).alias("products"),
                 F.count_if(F.col("margin") < 0).alias("negative_margin_count"))


def _scrap_input(spark, root):
    return views(spark, root).work_orders_summary().filter(
        F.col("work_order_status") == "Completed with Scrap")


def scrap_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Scrap and completion rates of finished orders with scrap, per product and reason."""
    agg = _scrap_input(spark, root).groupBy("product_id", "product_name", "scrap_reason").agg(
        F.count(F.lit(1)).alias("work_orders"),
        F.sum("order_qty").cast("bigint").alias("total_ordered"),
        F.sum("scrapped_qty").cast("bigint").alias("total_scrapped"),
        F.sum("stocked_qty").cast("bigint").alias("total_stocked"))
    return agg.select("product_id", "product_name", "scrap_reason", "work_orders",
                      "total_ordered", "total_scrapped", "total_stocked",
                      pct("total_scrapped", "total_ordered").alias("scrap_rate_pct"),
                      pct("total_stocked", "total_ordered").alias("completion_rate_pct"))


def scrap_analysis_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = scrap_analysis(spark, root)
    reason = _scrap_input(spark, root).agg(
        F.mode("scrap_reason", deterministic=True)).scalar()
    return rows.agg(F.sum("work_orders").alias("orders"),
                    F.avg("scrap_rate_pct").alias("mean_scrap_rate_pct"),
                    F.sum("total_scrapped").alias("scrapped_units"),
                    argmax("product_name", "scrap_rate_pct", "product_id")
                    .alias("worst_product")).withColumn("commonest_reason", reason)


def bom_costs(spark: SparkSession, root: str, assembly_pattern: str = "%gravel%") -> DataFrame:
    """Direct components of assemblies whose name matches a LIKE pattern (any case)."""
    v = views(spark, root)
    edges = v.bill_of_materials().filter(F.col("assembly_product_name").ilike(assembly_pattern))
    cost = v.t.product_master.select(
        F.col("product_id").alias("component_product_id"), "standard_cost")
    return edges.join(cost, "component_product_id", "inner").select(
        "bom_id", "assembly_product_name", "component_product_id", "component_product_name",
        "bom_level", "per_assembly_qty", "standard_cost",
        (F.col("per_assembly_qty") * F.col("standard_cost").cast("double"))
        .alias("extended_cost"))


def bom_costs_summary(spark: SparkSession, root: str, assembly_pattern: str = "%gravel%") -> DataFrame:
    rows = bom_costs(spark, root, assembly_pattern)
    return rows.agg(F.count(F.lit(1)).alias("components"),
                    F.count_distinct("bom_level").alias("levels"),
                    F.sum("extended_cost").alias("total_cost"),
                    argmax("component_product_name", "extended_cost", "bom_id")
                    .alias("dearest_component"))


def transaction_trends(spark: SparkSession, root: str, product_id: int = 3000000003,
                       since_month: str = "2022-01", purchase_code: str = "P",
                       sales_code: str = "S", work_code: str = "W") -> DataFrame:
    """Monthly purchase, sales and work-order quantities of one product and the net change."""
    s = views(spark, root).product_transactions_summary(since_month).filter(
        F.col("product_id") == product_id)

    def qty(code):
        return F.coalesce(F.sum(F.when(F.col("transaction_type") == code,
                                       F.col("total_quantity"))), F.lit(0)).cast("bigint")

    agg = s.groupBy("transaction_month").agg(
        qty(purchase_code).alias("purchase_qty"), qty(sales_code).alias("sales_qty"),
        qty(work_code).alias("work_qty"),
        F.sum("transaction_count").alias("transaction_count"))
    return agg.select("transaction_month", "purchase_qty", "sales_qty", "work_qty",
                      (F.col("purchase_qty") - F.col("sales_qty") - F.col("work_qty"))
                      .alias("net_change"), "transaction_count")


def transaction_trends_summary(spark: SparkSession, root: str, product_id: int = 3000000003,
                               since_month: str = "2022-01") -> DataFrame:
    rows = transaction_trends(spark, root, product_id, since_month)
    activity = F.col("purchase_qty") + F.col("sales_qty") + F.col("work_qty")
    return rows.agg(F.count(F.lit(1)).alias("months"),
                    F.sum("transaction_count").alias("transactions"),
                    F.sum("net_change").alias("net_change"),
                    F.avg(activity.cast("double")).alias("mean_monthly_quantity"),
                    argmax("transaction_month", "transaction_count").alias("busiest_month"))


def _stock_and_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold over all time and units on hand of products with either."""
    v = views(spark, root)
    sold = v.sales_order_detail().groupBy("product_id").agg(
        F.sum("order_qty").cast("bigint").alias("_sold"))
    p = v.t.product_master.select(
        "product_id", F.col("name").alias("product_name"), "category_name",
        F.coalesce(F.size("inventory"), F.lit(0)).alias("_elements"),
        F.aggregate("inventory", F.lit(0).cast("bigint"),
                    lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)).cast("bigint"))
        .alias("_on_hand"))
    j = p.join(sold, "product_id", "left").filter(
        F.col("_sold").isNotNull() | (F.col("_elements") > 0))
    return j.select("product_id", "product_name", "category_name",
                    F.coalesce("_sold", F.lit(0)).cast("bigint").alias("units_sold"),
                    F.coalesce("_on_hand", F.lit(0)).cast("bigint").alias("units_on_hand"))


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Units sold over all time against units on hand, per product."""
    return _stock_and_sales(spark, root).select(
        "product_id", "product_name", "units_sold", "units_on_hand",
        ratio("units_sold", "units_on_hand").alias("turnover"))


def stock_turnover_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stock, sales and turnover per product, per category and in total, largest stock first.

    One rollup gives all three levels. Turnover is the ratio of a row's own
    sums. The ranking window sees one row per product, not the sales.
    """
    rows = _stock_and_sales(spark, root).withColumn("_p", F.struct("product_id", "product_name"))
    rolled = rows.rollup("category_name", "_p").agg(
        F.grouping_id().alias("_g"), F.sum("units_on_hand").alias("units_on_hand"),
        F.sum("units_sold").alias("units_sold"))
    level = F.when(F.col("_g") == 0, "product").when(F.col("_g") == 1, "category").otherwise("all")
    first = Window.partitionBy("level").orderBy(
        F.desc("units_on_hand"), F.asc_nulls_last("product_id"), F.asc_nulls_last("category_name"))
    return rolled.select(
        level.alias("level"), "category_name", "_p.product_id", "_p.product_name", "units_on_hand",
        "units_sold", ratio("units_sold", "units_on_hand").alias("turnover")).withColumn(
        "stock_rank", F.row_number().over(first))


def realised_margin(spark: SparkSession, root: str) -> DataFrame:
    """Monthly margin per product, each sale at the standard cost in force on its order date.

    The cost period is picked inside the joined product row, so a line counts
    once however many periods its product has. Without a period in force, the
    product's current standard cost applies.
    """
    v = views(spark, root)
    costs = v.t.product_master.select("product_id", "standard_cost", "cost_history")
    in_force = F.filter("cost_history", lambda h: h["standard_cost"].isNotNull()
                        & (h["start_date"] <= F.col("order_date"))
                        & (h["end_date"].isNull() | (F.col("order_date") <= h["end_date"])))
    latest = F.array_max(F.transform(in_force, lambda h: F.struct(h["start_date"], h["standard_cost"].alias("cost"))))
    lines = v.sales_order_detail().join(costs, "product_id").withColumn(
        "_cost", F.col("order_qty") * F.coalesce(latest["cost"], F.col("standard_cost")))
    sums = lines.groupBy(month_key("order_date").alias("order_month"), "product_id", "product_name").agg(
        F.sum("order_qty").cast("bigint").alias("units"),
        F.sum("line_total").cast("decimal(29,4)").alias("revenue"),
        F.sum("_cost").cast("decimal(38,4)").alias("cost"))
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(38,4)")
    return sums.withColumn("margin", margin).withColumn("margin_pct", pct("margin", "revenue"))


def inventory_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Stock per location ranked largest first (one row per location)."""
    agg = views(spark, root).inventory_current().groupBy("location_id").agg(
        F.max("location_name").alias("location_name"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("product_id").alias("product_count"))
    w = Window.orderBy(F.desc("total_quantity"), "location_id")
    return agg.withColumn("stock_rank", F.row_number().over(w))


def work_order_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Scrap rate, completion rate and mean production days per product."""
    w = views(spark, root).work_orders_summary()
    agg = w.groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("work_orders"),
        F.sum("order_qty").cast("bigint").alias("total_ordered"),
        F.sum("scrapped_qty").alias("_scrapped"), F.sum("stocked_qty").alias("_stocked"),
        F.avg(F.when(F.col("end_date").isNotNull(), days_between("end_date", "start_date")))
        .alias("avg_production_days"))
    return agg.select("product_id", "product_name", "work_orders", "total_ordered",
                      pct("_scrapped", "total_ordered").alias("scrap_rate_pct"),
                      pct("_stocked", "total_ordered").alias("completion_rate_pct"),
                      "avg_production_days")


def production_delays(spark: SparkSession, root: str) -> DataFrame:
    """Work orders of the best-selling product that ended after their due date."""
    v = views(spark, root)
    sold = v.sales_order_detail().groupBy("product_id").agg(F.sum("order_qty").alias("q"))
    top = sold.agg(argmax("product_id", "q", "product_id")).scalar()
    late = v.work_orders_summary().filter(
        (F.col("product_id") == top) & (F.col("end_date") > F.col("due_date")))
    return late.groupBy("scrap_reason").agg(
        F.count(F.lit(1)).alias("late_orders"),
        F.avg(days_between("end_date", "due_date")).alias("avg_delay_days"))


def work_order_cost_overrun(spark: SparkSession, root: str) -> DataFrame:
    """Work orders whose standard cost in force at start exceeds today's standard cost.

    The cost period in force is found inside the joined product row (array
    filter and max), so the range condition needs no exploded join.
    """
    v = views(spark, root)
    prod = v.t.product_master.select(
        "product_id", F.col("standard_cost").alias("current_cost"), "cost_history")
    w = v.t.work_order.select("work_order_id", "product_id", "start_date")
    j = w.join(prod, "product_id", "inner")
    in_force = F.filter("cost_history", lambda h: (h["start_date"] <= F.col("start_date")) & (
        h["end_date"].isNull() | (F.col("start_date") <= h["end_date"])))
    latest = F.array_max(F.transform(in_force, lambda h: F.struct(
        h["start_date"].alias("s"), h["standard_cost"].alias("c"))))
    j = j.withColumn("_p", latest)
    out = j.filter(F.col("_p").isNotNull()).select(
        "work_order_id", "product_id", "start_date", F.col("_p.c").alias("cost_at_start"),
        "current_cost")
    return out.filter(F.col("cost_at_start") > F.col("current_cost")).withColumn(
        "cost_difference", F.col("cost_at_start") - F.col("current_cost"))


def bom_explosion(spark: SparkSession, root: str, root_pattern: str = "%gravel%",
                  max_depth: int = 10) -> DataFrame:
    """All descendant components of matching assemblies over open edges.

    A bounded loop of joins, one level per pass: each pass extends every path
    by one open edge whose component is not already on the path, so cycles end
    the walk. Each level is checkpointed to the shared checkpoint folder, which
    cuts lineage and keeps later passes from recomputing earlier ones.
    """
    v = views(spark, root)
    checkpoint_dir(spark)
    bom = v.t.bill_of_materials.filter(
        F.col("end_date").isNull() & F.col("product_assembly_id").isNotNull())
    edges = bom.select(
        "bom_id", F.col("product_assembly_id").alias("parent"),
        F.col("component_id").alias("child"), F.col("per_assembly_qty").alias("q"))
    roots = v.t.product_master.filter(F.col("name").ilike(root_pattern)).select(
        F.col("product_id").alias("parent"))
    level = (edges.join(roots, "parent", "left_semi")
             .filter(F.col("child") != F.col("parent"))
             .select(F.col("parent").alias("root_product_id"),
                     F.array("bom_id").alias("bom_path"),
                     F.array("parent", "child").alias("visited"),
                     F.col("child").alias("component_product_id"),
                     F.lit(1).alias("depth"), F.col("q").alias("extended_qty")))
    levels = []
    for depth in range(1, max_depth + 1):
        level = level.checkpoint()
        if level.isEmpty():
            break
        levels.append(level)
        if depth == max_depth:
            break
        nxt = level.join(edges, level.component_product_id == edges.parent, "inner")
        level = nxt.filter(~F.array_contains("visited", F.col("child"))).select(
            "root_product_id", F.concat("bom_path", F.array("bom_id")).alias("bom_path"),
            F.concat("visited", F.array("child")).alias("visited"),
            F.col("child").alias("component_product_id"),
            (F.col("depth") + 1).alias("depth"),
            (F.col("extended_qty") * F.col("q")).alias("extended_qty"))
    schema_level = level
    paths = levels[0] if levels else schema_level.limit(0)
    for extra in levels[1:]:
        paths = paths.unionByName(extra)
    parents = edges.select(F.col("parent").alias("component_product_id")).distinct() \
        .withColumn("_has_edges", F.lit(True))
    cost = v.t.product_master.select(
        F.col("product_id").alias("component_product_id"),
        F.col("standard_cost").alias("unit_cost"))
    out = (paths.join(parents, "component_product_id", "left")
           .join(cost, "component_product_id", "left"))
    return out.select("root_product_id", "bom_path", "component_product_id",
                      F.col("depth").cast("int").alias("depth"), "extended_qty",
                      F.col("_has_edges").isNull().alias("is_leaf"), "unit_cost",
                      (F.col("extended_qty") * F.col("unit_cost").cast("double"))
                      .alias("extended_cost"))


def product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Review count and mean, lowest and highest rating per reviewed product."""
    return views(spark, root).product_reviews().groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def products_no_longer_selling(spark: SparkSession, root: str,
                               since: str = "2025-01-01 00:00:00") -> DataFrame:
    """Products with no sale on or after `since`, with status and last sale date."""
    v = views(spark, root)
    last = v.sales_order_detail().groupBy("product_id").agg(
        F.max("order_date").alias("last_order_date"))
    p = v.products_master().select("product_id", "product_name", "product_status")
    j = p.join(last, "product_id", "left")
    return j.filter(F.col("last_order_date").isNull() | (F.col("last_order_date") < ntz(since)))


def work_orders_by_scrap_reason(spark: SparkSession, root: str) -> DataFrame:
    """Work orders, scrapped units and share of all scrap per scrap reason."""
    agg = views(spark, root).work_orders_summary().groupBy("scrap_reason").agg(
        F.count(F.lit(1)).alias("work_orders"),
        F.sum("scrapped_qty").cast("bigint").alias("scrapped_units"))
    return agg.withColumn("scrap_share_pct", share_pct("scrapped_units"))


def product_sales_trend(spark: SparkSession, root: str, name_pattern: str = "%e-drive%") -> DataFrame:
    """Monthly units, revenue and growth for products matching a name or subcategory pattern."""
    m = views(spark, root).sales_by_product_month().filter(
        F.col("product_name").ilike(name_pattern)
        | F.col("product_subcategory").ilike(name_pattern))
    agg = m.groupBy("order_month").agg(F.sum("total_quantity").alias("units"),
                                       F.sum("total_revenue").alias("revenue"))
    return agg.withColumn("growth_pct", growth_pct("revenue", Window.orderBy("order_month")))


def material_requirements(spark: SparkSession, root: str) -> DataFrame:
    """Direct components that the work orders in progress need, against stock and open purchases.

    Orders are summed per product before they meet the bill of materials, and
    repeated edges of one assembly are added up first, so an order counts once.
    """
    t = views(spark, root).t
    orders = t.work_order.filter(F.col("end_date").isNull()).groupBy("product_id").agg(
        F.sum("order_qty").alias("_ordered"), F.count(F.lit(1)).alias("_orders"))
    edges = t.bill_of_materials.filter(F.col("end_date").isNull()).groupBy(
        F.col("product_assembly_id").alias("product_id"), "component_id").agg(
        F.sum("per_assembly_qty").alias("_per_assembly"))
    needs = orders.join(edges, "product_id").groupBy("component_id").agg(
        F.sum(F.col("_ordered") * F.col("_per_assembly")).alias("required_qty"),
        F.sum("_orders").alias("work_order_count"))
    stock = t.product_master.select(
        F.col("product_id").alias("component_id"), F.col("name").alias("component_name"),
        F.aggregate("inventory", F.lit(0).cast("bigint"),
                    lambda total, x: total + F.coalesce(x["quantity"], F.lit(0))).alias("_on_hand"))
    bought = t.purchase_order_line.filter(F.col("status").isin(1, 2)).groupBy(
        F.col("product_id").alias("component_id")).agg(F.sum("order_qty").alias("_on_order"))
    on_hand, on_order = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("_on_hand", "_on_order"))
    return needs.join(stock, "component_id", "left").join(bought, "component_id", "left").select(
        "component_id", "component_name", "required_qty", "work_order_count",
        on_hand.alias("on_hand_qty"), on_order.alias("on_order_qty"),
        F.greatest(F.col("required_qty") - on_hand - on_order, F.lit(0.0)).alias("shortage_qty"))


# Movement types with the table, key and quantity of the documents they are booked for.
MOVEMENT_DOCUMENTS = {
    "S": ("sales_order_detail", "sales_order_detail_id", "order_qty"),
    "W": ("work_order", "work_order_id", "stocked_qty"),
    "P": ("purchase_order_line", "purchase_order_detail_id", "received_qty"),
}


def stock_movement_reconciliation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Documents whose quantity differs from their booked movements, and movements without a document.

    Documents and movements are stacked and summed per document in a single
    aggregation instead of an outer join. Movements of unknown type are written
    to `out`, a new folder (by default one under the shared checkpoint folder).
    """
    v = views(spark, root)
    moves = v.transactions_deduplicated()
    known = F.coalesce(F.col("transaction_type").isin(*MOVEMENT_DOCUMENTS), F.lit(False))
    moves.filter(~known).write.parquet(out or scratch_path(spark, f"unknown-movements-{uuid.uuid4().hex}"))
    line = F.when(F.col("transaction_type") == "W", F.col("reference_order_id")).otherwise(
        F.col("reference_order_line_id"))
    none = F.lit(None).cast("bigint")
    rows = moves.filter(known).select(
        F.col("transaction_type").alias("movement_type"), line.alias("document_id"),
        none.alias("document"), F.col("quantity").cast("bigint").alias("posted"))
    for kind, (table, key, quantity) in MOVEMENT_DOCUMENTS.items():
        rows = rows.unionAll(v.t.read(table).select(
            F.lit(kind), key, F.coalesce(quantity, F.lit(0)).cast("bigint"), none))
    sums = rows.groupBy("movement_type", "document_id").agg(
        F.sum("document").alias("document_qty"),
        F.coalesce(F.sum("posted"), F.lit(0)).cast("bigint").alias("posted_qty"),
        F.count("posted").alias("movement_count"))
    finding = (F.when(F.col("document_qty").isNull(), "no document")
               .when(F.col("movement_count") == 0, "not posted")
               .when(F.col("posted_qty") < F.col("document_qty"), "under").otherwise("over"))
    return sums.filter(~F.col("document_qty").eqNullSafe(F.col("posted_qty"))).withColumn("finding", finding)
