"""Caller-supplied analyses: run a transformation over the views and return
its rows and a one-row summary, ready for normalisation and export."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.plans.views import Views, views
from chainring.sources.export import normalize_result


def run_analysis(spark: SparkSession, root: str, rows_fn: Callable[[Views], DataFrame],
                 summary_fn: Callable[[DataFrame], DataFrame] | None = None,
                 normalize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Apply `rows_fn` to the views; summarise with `summary_fn` (default: row count)."""
    rows = rows_fn(views(spark, root))
    summary = summary_fn(rows) if summary_fn else rows.agg(F.count(F.lit(1)).alias("rows"))
    if normalize:
        rows, summary = normalize_result(rows), normalize_result(summary)
    return rows, summary


def per_group(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
              schema: str) -> DataFrame:
    """Per-group pandas logic for analyses Spark's built-ins cannot express."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def product_scorecard(v: Views) -> DataFrame:
    """Example analysis: sales, production and purchasing volumes per product."""
    sold = v.sales_order_detail().groupBy("product_id").agg(
        F.sum("order_qty").cast("bigint").alias("units_sold"),
        F.sum("line_total").alias("revenue"))
    made = v.work_orders_summary().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("work_orders"),
        F.sum("scrapped_qty").cast("bigint").alias("units_scrapped"))
    bought = v.purchase_order_detail().groupBy("product_id").agg(
        F.sum("order_qty").cast("bigint").alias("units_purchased"))
    p = v.products_master().select("product_id", "product_name", "product_category")
    return (p.join(sold, "product_id", "left").join(made, "product_id", "left")
            .join(bought, "product_id", "left"))


def product_scorecard_summary(rows: DataFrame, v: Views) -> DataFrame:
    headcount = v.employees_master().agg(F.count_distinct("employee_id")).scalar()
    return rows.agg(F.count(F.lit(1)).alias("products"), F.sum("revenue").alias("revenue"),
                    F.sum("units_scrapped").alias("units_scrapped"),
                    F.sum("units_purchased").alias("units_purchased")).withColumn(
        "employees", headcount)


def custom_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The example scorecard run through the analysis runner (rows part)."""
    rows, _ = run_analysis(spark, root, product_scorecard)
    return rows


def custom_analysis_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary part of the example scorecard."""
    v = views(spark, root)
    _, summary = run_analysis(spark, root, product_scorecard,
                              lambda rows: product_scorecard_summary(rows, v))
    return summary
