"""Checks of the references between stored tables after a load."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.session import scratch_path
from chainring.sources.tables import Tables

# Parent table, matched on its first column, and the columns that refer to it.
REFERENCES = {
    "sales_customer": ("sales_order_header.customer_id",),
    "sales_territory": ("sales_order_header.territory_id", "sales_customer.territory_id",
                        "employee_master.territory_id"),
    "employee_master": ("sales_order_header.salesperson_id", "purchase_order_line.employee_id"),
    "sales_order_header": ("sales_order_detail.sales_order_id",),
    "product_master": ("sales_order_detail.product_id", "work_order.product_id", "transaction_history.product_id",
                       "purchase_order_line.product_id", "bill_of_materials.product_assembly_id",
                       "bill_of_materials.component_id"),
}


def broken_rows(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Rows of `child` whose `column` is set but is no value of the parent's first column."""
    keys = parent.select(F.col(parent.columns[0]).alias(column)).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def referential_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per reference with its null and broken values counted.

    The broken rows are first written to `out`, a new folder (by default one
    under the shared checkpoint folder), as JSON texts beside the reference
    that they break; the counts are read from there.
    """
    out = out or scratch_path(spark, f"broken-references-{uuid.uuid4().hex}")
    tables = Tables(spark, root)
    broken, totals = [], []
    for parent, columns in REFERENCES.items():
        for child, column in (c.split(".") for c in columns):
            name = [F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                    F.lit(parent).alias("parent_table")]
            rows = tables.read(child)
            broken.append(broken_rows(rows, column, tables.read(parent)).select(
                *name, F.col(column).cast("string").alias("value"), F.to_json(F.struct("*")).alias("row")))
            totals.append(rows.agg(F.count(F.lit(1)).alias("row_count"),
                                   F.count_if(F.col(column).isNull()).alias("null_count"))
                          .select(*name, "row_count", "null_count"))
    reduce(DataFrame.unionAll, broken).write.parquet(out)
    found = spark.read.parquet(out).groupBy("child_table", "child_column", "value").agg(
        F.count(F.lit(1)).alias("n")).groupBy("child_table", "child_column").agg(
        F.sum("n").alias("broken_count"), F.count(F.lit(1)).alias("broken_values"))
    return reduce(DataFrame.unionAll, totals).join(found, ["child_table", "child_column"], "left").select(
        "child_table", "child_column", "parent_table", "row_count", "null_count",
        F.coalesce("broken_count", F.lit(0)).cast("bigint").alias("broken_count"),
        F.coalesce("broken_values", F.lit(0)).cast("bigint").alias("broken_values"))
