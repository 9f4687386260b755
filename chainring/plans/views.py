"""The 25 analytical views, built as DataFrame plans over the source tables.

Each view is a lazy DataFrame; `Views` memoises them per source folder so that
analyses sharing a view share one plan. Spark chooses by size which sides it
broadcasts. Aggregating views aggregate the fact table first and attach
dimension names afterwards, so the join touches one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import (
    full_name, month_key, month_start, next_month_start, ratio, status_label,
)
from chainring.sources.tables import Tables

# Sales order status codes and their labels.
SALES_STATUS = {1: "In Process", 2: "Approved", 3: "Backordered", 4: "Rejected",
                5: "Shipped", 6: "Cancelled"}
# Purchase order status codes and their labels.
PURCHASE_STATUS = {1: "Pending", 2: "Approved", 3: "Rejected", 4: "Complete"}

# Registered names of the views, in the analytical naming users query by SQL.
VIEW_NAMES = (
    "vw_sales_order_header", "vw_sales_order_detail", "vw_customers_master",
    "vw_salesperson_master", "vw_sales_territory_master", "vw_sales_by_territory_month",
    "vw_sales_by_salesperson_month", "vw_sales_by_product_month", "vw_sales_reasons_analysis",
    "vw_products_master", "vw_inventory_current", "vw_work_orders_summary",
    "vw_product_transactions_summary", "vw_manufacturing_costs", "vw_bill_of_materials",
    "vw_product_reviews", "vw_purchase_order_header", "vw_purchase_order_detail",
    "vw_vendors_master", "vw_procurement_by_vendor", "vw_purchase_trends_monthly",
    "vw_employees_master", "vw_departments_master", "vw_employee_pay_history",
    "vw_employee_dept_history",
)


class Views:
    """The analytical views over one folder of source tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)
        self._memo: dict[str, DataFrame] = {}

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # ---- dimensions: one row per key, as stored -----------------------------

    def territory_names(self) -> DataFrame:
        return self.t.sales_territory.select(
            "territory_id", F.col("name").alias("territory_name"),
            F.col("country_region_code").alias("territory_country"),
            F.col("group_name").alias("territory_group"))

    def customer_names(self) -> DataFrame:
        return self.t.sales_customer.select(
            "customer_id", F.coalesce(full_name(), F.col("store_name")).alias("customer_name"))

    def salesperson_names(self) -> DataFrame:
        return self.t.employee_master.filter(F.col("sales_ytd").isNotNull()).select(
            F.col("employee_id").alias("salesperson_id"), full_name().alias("salesperson_name"))

    def employee_names(self) -> DataFrame:
        return self.t.employee_master.select("employee_id", full_name().alias("employee_name"))

    def product_names(self) -> DataFrame:
        return self.t.product_master.select(
            "product_id", F.col("name").alias("product_name"), "product_number",
            F.col("subcategory_name").alias("product_subcategory"),
            F.col("category_name").alias("product_category"))

    # ---- sales ------------------------------------------------------------

    def sales_order_header(self) -> DataFrame:
        def build():
            h = self.t.sales_order_header
            return (h.join(self.customer_names(), "customer_id", "left")
                    .join(self.salesperson_names(), "salesperson_id", "left")
                    .join(self.territory_names(), "territory_id", "left")
                    .select("sales_order_id", "revision_number", "order_date", "due_date",
                            "ship_date", "status",
                            status_label("status", SALES_STATUS).alias("status_name"),
                            "online_order_flag", "sales_order_number", "purchase_order_number",
                            "account_number", "customer_id", "customer_name", "salesperson_id",
                            "salesperson_name", "territory_id", "territory_name",
                            "territory_country", "territory_group", "subtotal", "tax_amt",
                            "freight", "total_due", "comment"))
        return self._once("sales_order_header", build)

    def sales_order_detail(self) -> DataFrame:
        def build():
            d = self.t.sales_order_detail
            h = self.t.sales_order_header.select("sales_order_id", "order_date", "customer_id",
                                                 "territory_id")
            terr = self.territory_names().select("territory_id", "territory_name")
            return (d.join(h, "sales_order_id", "inner")
                    .join(self.product_names(), "product_id", "inner")
                    .join(terr, "territory_id", "left")
                    .select("sales_order_id", "sales_order_detail_id", "order_date", "order_qty",
                            "product_id", "product_name", "product_number",
                            "product_subcategory", "product_category", "unit_price",
                            "unit_price_discount", "line_total", "customer_id", "territory_id",
                            "territory_name"))
        return self._once("sales_order_detail", build)

    def customers_master(self) -> DataFrame:
        def build():
            terr = self.territory_names().select("territory_id", "territory_name")
            return (self.t.sales_customer.join(terr, "territory_id", "left")
                    .select("customer_id",
                            F.coalesce(full_name(), F.col("store_name")).alias("customer_name"),
                            F.when(F.col("person_id").isNotNull(), "Person")
                            .otherwise("Store").alias("customer_type"),
                            "person_type", "title", "first_name", "last_name", "store_name",
                            "territory_id", "territory_name", "account_number"))
        return self._once("customers_master", build)

    def salesperson_master(self) -> DataFrame:
        def build():
            terr = self.territory_names().select("territory_id", "territory_name")
            return (self.t.employee_master.filter(F.col("sales_ytd").isNotNull())
                    .join(terr, "territory_id", "left")
                    .select(F.col("employee_id").alias("salesperson_id"),
                            full_name().alias("salesperson_name"), "territory_id",
                            "territory_name", "sales_quota", "bonus", "commission_pct",
                            "sales_ytd", "sales_last_year"))
        return self._once("salesperson_master", build)

    def sales_territory_master(self) -> DataFrame:
        return self._once("sales_territory_master", lambda: self.t.sales_territory.select(
            "territory_id", F.col("name").alias("territory_name"),
            F.col("country_region_code").alias("country_code"),
            F.col("group_name").alias("territory_group"),
            "sales_ytd", "sales_last_year", "cost_ytd", "cost_last_year"))

    def sales_by_territory_month(self, since_month: str | None = None,
                                 approx_customers: bool = False) -> DataFrame:
        def build():
            h = self.t.sales_order_header
            if since_month:
                h = h.filter(F.col("order_date") >= month_start(since_month))
            customers = (F.approx_count_distinct("customer_id", 0.01) if approx_customers
                         else F.count_distinct("customer_id"))
            agg = (h.groupBy(month_key("order_date").alias("order_month"), "territory_id")
                   .agg(F.count(F.lit(1)).alias("order_count"),
                        F.sum("total_due").alias("total_revenue"),
                        customers.alias("unique_customers")))
            terr = self.territory_names().select(
                "territory_id", "territory_name", F.col("territory_country").alias("country_code"))
            return (agg.join(terr, "territory_id", "left")
                    .select("order_month", "territory_id", "territory_name", "country_code",
                            "order_count", "total_revenue",
                            ratio("total_revenue", "order_count").alias("avg_order_value"),
                            F.col("unique_customers").cast("bigint").alias("unique_customers")))
        return self._once(("sales_by_territory_month", since_month, approx_customers), build)

    def sales_by_salesperson_month(self) -> DataFrame:
        def build():
            h = self.t.sales_order_header.filter(F.col("salesperson_id").isNotNull())
            agg = (h.groupBy(month_key("order_date").alias("order_month"), "salesperson_id")
                   .agg(F.count(F.lit(1)).alias("order_count"),
                        F.sum("total_due").alias("total_revenue"),
                        F.count_distinct("customer_id").alias("unique_customers")))
            names = self.employee_names().select(F.col("employee_id").alias("salesperson_id"),
                                                 F.col("employee_name").alias("salesperson_name"))
            return (agg.join(names, "salesperson_id", "left")
                    .select("order_month", "salesperson_id", "salesperson_name", "order_count",
                            "total_revenue",
                            ratio("total_revenue", "order_count").alias("avg_order_value"),
                            "unique_customers"))
        return self._once("sales_by_salesperson_month", build)

    def sales_by_product_month(self, from_month: str | None = None,
                               to_month: str | None = None) -> DataFrame:
        def build():
            d = self.t.sales_order_detail.select("sales_order_id", "product_id", "order_qty",
                                                 "line_total", "unit_price")
            h = self.t.sales_order_header.select("sales_order_id", "order_date")
            if from_month:
                h = h.filter(F.col("order_date") >= month_start(from_month))
            if to_month:
                h = h.filter(F.col("order_date") < next_month_start(to_month))
            # Lines are still dealt by order after the join, so their sums per order need
            # no shuffle, and orders are then counted as rows.
            agg = (d.join(h, "sales_order_id", "inner")
                   .groupBy("sales_order_id", "order_date", "product_id")
                   .agg(F.sum("order_qty").alias("quantity"), F.sum("line_total").alias("revenue"),
                        F.sum(F.col("unit_price").cast("double")).alias("prices"), F.count("unit_price").alias("priced"))
                   .groupBy(month_key("order_date").alias("order_month"), "product_id")
                   .agg(F.count(F.lit(1)).alias("order_count"),
                        F.sum("quantity").cast("bigint").alias("total_quantity"),
                        F.sum("revenue").cast("decimal(29,4)").alias("total_revenue"),
                        (F.sum("prices") / F.sum("priced")).alias("avg_unit_price")))
            prod = self.product_names().drop("product_number")
            return (agg.join(prod, "product_id", "inner")
                    .select("order_month", "product_id", "product_name", "product_subcategory",
                            "product_category", "order_count", "total_quantity",
                            "total_revenue", "avg_unit_price"))
        return self._once(("sales_by_product_month", from_month, to_month), build)

    def sales_reasons_analysis(self) -> DataFrame:
        def build():
            h = self.t.sales_order_header.select(
                "sales_order_id", "total_due",
                F.explode(F.array_distinct("sales_reasons")).alias("reason_name"))
            return (h.filter(F.col("reason_name").isNotNull())
                    .groupBy("reason_name")
                    .agg(F.count(F.lit(1)).alias("order_count"),
                         F.sum("total_due").alias("total_revenue")))
        return self._once("sales_reasons_analysis", build)

    # ---- production ---------------------------------------------------------

    def products_master(self) -> DataFrame:
        return self._once("products_master", lambda: self.t.product_master.select(
            "product_id", F.col("name").alias("product_name"), "product_number", "color",
            "standard_cost", "list_price", "size", "weight", "subcategory_id",
            F.col("subcategory_name").alias("product_subcategory"), "category_id",
            F.col("category_name").alias("product_category"), "model_id", "model_name",
            "sell_start_date", "sell_end_date", "discontinued_date",
            F.when(F.col("discontinued_date").isNull(), "Active")
            .otherwise("Discontinued").alias("product_status")))

    def inventory_current(self) -> DataFrame:
        return self._once("inventory_current", lambda: self.t.product_master.select(
            "product_id", F.col("name").alias("product_name"),
            F.inline("inventory")).select(
            "product_id", "product_name", "location_id", "location_name", "shelf", "bin",
            "quantity"))

    def work_orders_summary(self) -> DataFrame:
        def build():
            prod = self.product_names().select("product_id", "product_name")
            w = self.t.work_order
            return (w.join(prod, "product_id", "inner")
                    .select("work_order_id", "product_id", "product_name", "order_qty",
                            "stocked_qty", "scrapped_qty", "start_date", "end_date", "due_date",
                            "scrap_reason_id",
                            F.when(F.col("scrap_reason_id").isNotNull(), F.col("scrap_reason"))
                            .alias("scrap_reason"),
                            F.when(F.col("end_date").isNull(), "In Progress")
                            .when(F.col("scrapped_qty") > 0, "Completed with Scrap")
                            .otherwise("Completed").alias("work_order_status")))
        return self._once("work_orders_summary", build)

    def transactions_deduplicated(self, since_month: str | None = None) -> DataFrame:
        """Stock movements with reloaded copies removed and type codes cleaned.

        Rows equal in transaction_id are exact copies, so removing repeated
        rows (a hash aggregation on all columns) removes exactly the reloads.
        """
        tx = self.t.transaction_history
        if since_month:
            tx = tx.filter(F.col("transaction_date") >= month_start(since_month))
        return tx.distinct().withColumn(
            "transaction_type", F.upper(F.regexp_replace("transaction_type", r"(?U)^\s+|\s+$", "")))

    def product_transactions_summary(self, since_month: str | None = None) -> DataFrame:
        def build():
            tx = self.transactions_deduplicated(since_month)
            agg = (tx.groupBy(month_key("transaction_date").alias("transaction_month"),
                              "product_id", "transaction_type")
                   .agg(F.count(F.lit(1)).alias("transaction_count"),
                        F.sum("quantity").cast("bigint").alias("total_quantity"),
                        F.sum(F.col("actual_cost") * F.col("quantity")).alias("total_cost")))
            prod = self.product_names().select("product_id", "product_name")
            return (agg.join(prod, "product_id", "inner")
                    .select("transaction_month", "product_id", "product_name",
                            "transaction_type", "transaction_count", "total_quantity",
                            F.col("total_cost").cast("decimal(38,4)").alias("total_cost")))
        return self._once(("product_transactions_summary", since_month), build)

    def manufacturing_costs(self) -> DataFrame:
        def build():
            p = self.t.product_master.select(
                "product_id", "name", "standard_cost", "list_price",
                F.explode_outer("cost_history").alias("h"))
            margin = F.col("list_price") - F.col("standard_cost")
            return p.select(
                "product_id", F.col("name").alias("product_name"),
                F.col("standard_cost").alias("current_standard_cost"),
                F.col("list_price").alias("current_list_price"),
                margin.alias("current_margin"),
                F.when(F.col("list_price") > 0,
                       margin.cast("double") / F.col("list_price").cast("double") * 100.0)
                .otherwise(F.lit(0.0)).alias("current_margin_pct"),
                F.col("h.start_date").alias("cost_start_date"),
                F.col("h.end_date").alias("cost_end_date"),
                F.col("h.standard_cost").alias("historical_cost"))
        return self._once("manufacturing_costs", build)

    def bill_of_materials(self) -> DataFrame:
        def build():
            names = self.product_names().select("product_id", "product_name")
            comp = names.select(F.col("product_id").alias("component_id"),
                                F.col("product_name").alias("component_product_name"))
            asm = names.select(F.col("product_id").alias("product_assembly_id"),
                               F.col("product_name").alias("assembly_product_name"))
            return (self.t.bill_of_materials.join(comp, "component_id", "inner")
                    .join(asm, "product_assembly_id", "left")
                    .select("bom_id", F.col("product_assembly_id").alias("assembly_product_id"),
                            "assembly_product_name",
                            F.col("component_id").alias("component_product_id"),
                            "component_product_name", "bom_level", "per_assembly_qty",
                            F.col("unit_measure_code").alias("unit_measure"), "start_date",
                            "end_date"))
        return self._once("bill_of_materials", build)

    def product_reviews(self) -> DataFrame:
        return self._once("product_reviews", lambda: self.t.product_master.select(
            "product_id", F.col("name").alias("product_name"), F.inline("reviews")).select(
            "review_id", "product_id", "product_name", "reviewer_name", "review_date",
            "email_address", "rating", "comments"))

    # ---- purchasing ---------------------------------------------------------

    def purchase_order_header(self) -> DataFrame:
        def build():
            lines = self.t.purchase_order_line
            # Header columns repeat identically on every line of an order. The
            # texts are grouping keys, since Spark sorts its input for a `max` of text.
            same = ["revision_number", "status", "order_date", "vendor_id", "subtotal", "tax_amt",
                    "freight", "total_due"]
            agg = lines.groupBy("purchase_order_id", "vendor_name", "ship_method").agg(
                *[F.max(c).alias(c) for c in same], F.max("ship_date").alias("ship_date"))
            return agg.select(
                "purchase_order_id", "revision_number", "status",
                status_label("status", PURCHASE_STATUS).alias("status_name"), "order_date",
                "ship_date", "vendor_id", "vendor_name",
                F.col("ship_method").alias("ship_method_name"), "subtotal", "tax_amt", "freight",
                "total_due")
        return self._once("purchase_order_header", build)

    def purchase_order_detail(self) -> DataFrame:
        def build():
            prod = self.product_names().select("product_id", "product_name")
            return (self.t.purchase_order_line.join(prod, "product_id", "inner")
                    .select("purchase_order_id", "purchase_order_detail_id", "order_date",
                            "due_date", "product_id", "product_name", "order_qty", "unit_price",
                            "line_total", "received_qty", "rejected_qty", "stocked_qty",
                            "vendor_id", "vendor_name"))
        return self._once("purchase_order_detail", build)

    def vendors_master(self) -> DataFrame:
        def build():
            agg = self.t.purchase_order_line.groupBy(
                "vendor_id", "vendor_name", F.col("vendor_account_number").alias("account_number")).agg(
                F.max("credit_rating").alias("credit_rating"),
                F.max("preferred_vendor_status").alias("preferred_vendor"),
                F.max("active_flag").alias("active_flag"))
            return agg.select("vendor_id", "account_number", "vendor_name", "credit_rating",
                              "preferred_vendor", "active_flag",
                              F.when(F.col("active_flag") == 1, "Active")
                              .otherwise("Inactive").alias("vendor_status"))
        return self._once("vendors_master", build)

    def _orders_by_month(self, since_month: str | None) -> DataFrame:
        """One row per purchase order with its line totals, the shared first
        stage of the monthly procurement views."""
        def build():
            lines = self.t.purchase_order_line
            if since_month:
                lines = lines.filter(F.col("order_date") >= month_start(since_month))
            return (lines
                    .groupBy("purchase_order_id", month_key("order_date").alias("order_month"),
                             "vendor_id", "vendor_name")
                    .agg(F.count(F.lit(1)).alias("lines"),
                         F.sum("total_due").alias("line_spend"),
                         F.max("total_due").alias("order_total"),
                         F.sum("order_qty").alias("qty"),
                         F.sum("received_qty").alias("received"),
                         F.sum("rejected_qty").alias("rejected")))
        return self._once(("orders_by_month", since_month), build)

    def procurement_by_vendor(self, since_month: str | None = None) -> DataFrame:
        def build():
            agg = self._orders_by_month(since_month).groupBy(
                "order_month", "vendor_id", "vendor_name").agg(
                F.count(F.lit(1)).alias("po_count"),
                F.sum("line_spend").alias("total_spend"),
                F.sum("lines").alias("lines"),
                F.sum("qty").cast("bigint").alias("total_quantity"),
                F.sum("received").cast("bigint").alias("total_received"),
                F.sum("rejected").cast("bigint").alias("total_rejected"),
                F.sum("order_total").alias("header_spend"))
            return agg.select(
                "order_month", "vendor_id", "vendor_name", "po_count",
                F.col("total_spend").cast("decimal(29,4)").alias("total_spend"),
                ratio("total_spend", "lines").alias("avg_po_value"),
                "total_quantity", "total_received", "total_rejected",
                F.col("header_spend").cast("decimal(29,4)").alias("header_spend"),
                ratio("header_spend", "po_count").alias("header_avg_po_value"))
        return self._once(("procurement_by_vendor", since_month), build)

    def purchase_trends_monthly(self, since_month: str | None = None) -> DataFrame:
        def build():
            agg = self._orders_by_month(since_month).groupBy("order_month").agg(
                F.count(F.lit(1)).alias("po_count"),
                F.count_distinct("vendor_id").alias("vendor_count"),
                F.sum("line_spend").alias("total_spend"),
                F.sum("lines").alias("lines"),
                F.sum("qty").cast("bigint").alias("total_quantity"),
                F.sum("order_total").alias("header_spend"))
            return agg.select(
                "order_month", "po_count", "vendor_count",
                F.col("total_spend").cast("decimal(29,4)").alias("total_spend"),
                ratio("total_spend", "lines").alias("avg_po_value"), "total_quantity",
                F.col("header_spend").cast("decimal(29,4)").alias("header_spend"),
                ratio("header_spend", "po_count").alias("header_avg_po_value"))
        return self._once(("purchase_trends_monthly", since_month), build)

    # ---- human resources ----------------------------------------------------

    def employees_master(self) -> DataFrame:
        def build():
            e = self.t.employee_master.select(
                "employee_id", full_name().alias("employee_name"), "job_title", "hire_date",
                F.explode_outer(F.filter("department_history", lambda d: d["end_date"].isNull()))
                .alias("d"))
            return e.select("employee_id", "employee_name", "job_title",
                            F.col("d.department_name").alias("department_name"), "hire_date")
        return self._once("employees_master", build)

    def employee_dept_history(self) -> DataFrame:
        return self._once("employee_dept_history", lambda: self.t.employee_master.select(
            "employee_id", F.inline("department_history")).select(
            "employee_id", "department_id", "department_name", "shift_id", "shift_name",
            "start_date", "end_date"))

    def departments_master(self) -> DataFrame:
        return self._once("departments_master", lambda: self.t.employee_master.select(
            F.inline("department_history")).groupBy("department_id").agg(
            F.max("department_name").alias("department_name"),
            F.max("group_name").alias("group_name")))

    def employee_pay_history(self) -> DataFrame:
        return self._once("employee_pay_history", lambda: self.t.employee_master.select(
            "employee_id", F.inline("pay_history")).select(
            "employee_id", "rate_change_date", "rate", "pay_frequency"))

    def latest_pay(self) -> DataFrame:
        """Each employee's pay rows on the latest change date, ties kept.

        Computed inside each employee's row (array max and filter), so no
        window or shuffle is needed.
        """
        def build():
            e = self.t.employee_master.select(
                "employee_id", "pay_history",
                F.array_max(F.transform("pay_history", lambda p: p["rate_change_date"]))
                .alias("_latest"))
            return e.select("employee_id", F.inline(F.filter(
                "pay_history", lambda p: p["rate_change_date"] == F.col("_latest"))))
        return self._once("latest_pay", build)

    # ---- registry -----------------------------------------------------------

    def all_views(self) -> dict[str, DataFrame]:
        """Every view under its registered name."""
        builders = {
            "vw_sales_order_header": self.sales_order_header,
            "vw_sales_order_detail": self.sales_order_detail,
            "vw_customers_master": self.customers_master,
            "vw_salesperson_master": self.salesperson_master,
            "vw_sales_territory_master": self.sales_territory_master,
            "vw_sales_by_territory_month": self.sales_by_territory_month,
            "vw_sales_by_salesperson_month": self.sales_by_salesperson_month,
            "vw_sales_by_product_month": self.sales_by_product_month,
            "vw_sales_reasons_analysis": self.sales_reasons_analysis,
            "vw_products_master": self.products_master,
            "vw_inventory_current": self.inventory_current,
            "vw_work_orders_summary": self.work_orders_summary,
            "vw_product_transactions_summary": self.product_transactions_summary,
            "vw_manufacturing_costs": self.manufacturing_costs,
            "vw_bill_of_materials": self.bill_of_materials,
            "vw_product_reviews": self.product_reviews,
            "vw_purchase_order_header": self.purchase_order_header,
            "vw_purchase_order_detail": self.purchase_order_detail,
            "vw_vendors_master": self.vendors_master,
            "vw_procurement_by_vendor": self.procurement_by_vendor,
            "vw_purchase_trends_monthly": self.purchase_trends_monthly,
            "vw_employees_master": self.employees_master,
            "vw_departments_master": self.departments_master,
            "vw_employee_pay_history": self.employee_pay_history,
            "vw_employee_dept_history": self.employee_dept_history,
        }
        return {name: build() for name, build in builders.items()}


def views(spark: SparkSession, root: str) -> Views:
    """The views of one source folder."""
    return Views(spark, root)
