"""View jobs and the SQL surface: register tables and views, run caller SQL.

Each `*_view` function returns one analytical view of a source folder. The
views are registered under their `vw_` names and under their plain names, and
the source tables under their own names, so callers can mix SQL and DataFrames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.plans.views import views
from chainring.sources.tables import SOURCE_TABLES, Tables


def sales_order_header_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).sales_order_header()


def sales_order_detail_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).sales_order_detail()


def customers_master_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).customers_master()


def salesperson_master_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).salesperson_master()


def territory_master_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).sales_territory_master()


def sales_by_territory_month(spark: SparkSession, root: str,
                             since_month: str | None = None) -> DataFrame:
    return views(spark, root).sales_by_territory_month(since_month=since_month)


def sales_by_salesperson_month(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).sales_by_salesperson_month()


def sales_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).sales_by_product_month()


def sales_reasons_analysis(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).sales_reasons_analysis()


def products_master_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).products_master()


def inventory_current_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).inventory_current()


def work_orders_summary_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).work_orders_summary()


def product_transactions_summary(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).product_transactions_summary()


def manufacturing_costs(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).manufacturing_costs()


def bill_of_materials_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).bill_of_materials()


def product_reviews_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).product_reviews()


def purchase_order_header_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).purchase_order_header()


def purchase_order_detail_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).purchase_order_detail()


def vendors_master_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).vendors_master()


def procurement_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).procurement_by_vendor()


def purchase_trends_monthly(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).purchase_trends_monthly()


def employees_master_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).employees_master()


def departments_master_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).departments_master()


def employee_pay_history_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).employee_pay_history()


def employee_dept_history_view(spark: SparkSession, root: str) -> DataFrame:
    return views(spark, root).employee_dept_history()


def register_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Register the source tables and all 25 views as temporary views.

    Views get their `vw_` name and the same name without the prefix.
    Returns the registered DataFrames by name.
    """
    t = Tables(spark, root)
    registered: dict[str, DataFrame] = {}
    for name in SOURCE_TABLES:
        df = t.read(name)
        df.createOrReplaceTempView(name)
        registered[name] = df
    for name, df in views(spark, root).all_views().items():
        df.createOrReplaceTempView(name)
        df.createOrReplaceTempView(name[len("vw_"):])
        registered[name] = df
    return registered


def view_registration(spark: SparkSession, root: str) -> DataFrame:
    """Register everything and report each registered name with its size.

    One row per table or view: kind, column count and row count.
    """
    registered = register_views(spark, root)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("name"),
        F.lit("view" if name.startswith("vw_") else "table").alias("kind"),
        F.lit(len(df.columns)).alias("column_count"), "row_count")
        for name, df in registered.items()]
    return reduce(DataFrame.unionByName, parts)


def relation_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every registered table and view by name, with its kind and number of rows."""
    return view_registration(spark, root).select("name", "kind", "row_count")


# A sample parameterised query over the views: revenue per territory group
# since a date, for orders of a given status.
SAMPLE_SQL = """
SELECT territory_group, COUNT(*) AS orders, SUM(total_due) AS revenue
FROM vw_sales_order_header
WHERE order_date >= CAST(:since AS TIMESTAMP_NTZ) AND status = :status
GROUP BY territory_group
"""


def registered_names(spark: SparkSession) -> DataFrame:
    """Names of the temporary tables and views registered in the session."""
    names = [(t.name, t.tableType) for t in spark.catalog.listTables() if t.isTemporary]
    return spark.createDataFrame(names, "name string, table_type string")


def run_sql(spark: SparkSession, root: str, query: str, args: dict | None = None) -> DataFrame:
    """Run a caller's parameterised SQL (named `:markers`) over tables and views."""
    register_views(spark, root)
    return spark.sql(query, args=args or {})


def sql_over_views(spark: SparkSession, root: str, query: str = SAMPLE_SQL,
                   args: dict | None = None) -> DataFrame:
    """Run SQL over the registered tables and views (by default the sample query)."""
    if args is None and query is SAMPLE_SQL:
        args = {"since": "2024-01-01 00:00:00", "status": 5}
    return run_sql(spark, root, query, args)
