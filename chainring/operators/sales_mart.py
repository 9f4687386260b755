"""A stored table of monthly sales per territory, kept current order by order.

The store holds what each order counts for: its month, territory and revenue.
A refresh looks up what the changed orders counted for until now, takes that
off the monthly sums and adds what they count for today. It reads the changed
orders and the store, never all orders, and may be repeated, split or restarted
without counting an order twice.

Each refresh appends one table of orders and one of sums; runs of tables are
merged. A refresh without the success marker of its sums was cut short and is
never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import month_key
from chainring.sources.files import complete_versions
from chainring.streaming.session_log import merge_tables, state_tables

MART_SCHEMA = "order_month string, territory_id bigint, order_count bigint, revenue decimal(29,4)"
KEYS = ["order_month", "territory_id"]


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest refresh for each key."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "version").alias("r")).select(*keys, "r.*")


def _write_orders(rows: DataFrame, path: str) -> None:
    # Sorted by month, so that a lookup skips the months without changed orders.
    _newest(rows, ["sales_order_id"]).repartitionByRange("order_month", "sales_order_id") \
        .sortWithinPartitions("order_month", "sales_order_id").write.mode("overwrite").parquet(path)


def _write_sums(rows: DataFrame, path: str) -> None:
    _newest(rows, KEYS).write.mode("overwrite").parquet(path)


def read_sales_mart(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """The stored monthly sums as they are, or as they were before refresh number `before`."""
    tables = state_tables(spark, f"{store}/sums", end=before)
    if not tables:
        return spark.createDataFrame([], MART_SCHEMA)
    return _newest(spark.read.parquet(*tables), KEYS).filter("order_count > 0").drop("version")


def refresh_sales_mart(spark: SparkSession, store: str, changed: DataFrame) -> DataFrame:
    """Take in `changed`, the new and edited orders as they are now, one row each.

    Returns the count and revenue before and after, for each month and
    territory with a changed order. Orders keep their order date.
    """
    orders, sums = f"{store}/orders", f"{store}/sums"
    version = max(complete_versions(spark, sums, "batch"), default=-1) + 1
    _write_orders(changed.select(
        "sales_order_id", month_key("order_date").alias("order_month"), "territory_id",
        F.col("total_due").alias("revenue"), F.lit(version).alias("version")), f"{orders}/batch={version}")
    new = spark.read.parquet(f"{orders}/batch={version}")
    moved = new.select(*KEYS, F.lit(1).alias("n"), "revenue")
    earlier = state_tables(spark, orders, end=version)
    if earlier:
        months = [r.order_month for r in new.select("order_month").distinct().collect()]
        old = spark.read.parquet(*earlier).filter(F.col("order_month").isin(months)) \
            .join(new.select("sales_order_id"), "sales_order_id", "left_semi")
        moved = moved.unionAll(_newest(old, ["sales_order_id"]).select(*KEYS, F.lit(-1), F.negative("revenue")))
    # Stacked with the sums so far, so a null territory needs no null-safe join.
    known = read_sales_mart(spark, store, version)
    rows = moved.select("*", F.lit(True).alias("moved")).unionAll(known.select("*", F.lit(False)))
    _write_sums(rows.groupBy(*KEYS).agg(
        F.sum("n").alias("order_count"), F.sum("revenue").cast("decimal(29,4)").alias("revenue"),
        F.max("moved").alias("moved")).filter("moved").drop("moved").withColumn("version", F.lit(version)),
        f"{sums}/batch={version}")
    merge_tables(spark, orders, version, _write_orders)
    merge_tables(spark, sums, version, _write_sums)
    none = F.lit(None)
    touched = new.select(*KEYS).distinct().select("*", F.lit(True).alias("touched"), *[none.alias(c) for c in "abcd"])
    # Before, after and the changed keys are stacked, so a null territory needs no null-safe join.
    rows = touched \
        .unionAll(read_sales_mart(spark, store, version).select(
            "order_month", "territory_id", none, "order_count", none, "revenue", none)) \
        .unionAll(read_sales_mart(spark, store, version + 1).select(
            "order_month", "territory_id", none, none, "order_count", none, "revenue"))
    names = {"a": "order_count_before", "b": "order_count_after", "c": "revenue_before", "d": "revenue_after"}
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint" if c in "ab" else "decimal(29,4)").alias(name)
              for c, name in names.items()]
    return rows.groupBy("order_month", "territory_id").agg(F.max("touched").alias("touched"), *totals).filter(
        "touched").drop("touched")
