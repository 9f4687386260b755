"""Access to the stored source tables (one Parquet folder or file per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The twelve source tables of the operational database and the chat service.
SOURCE_TABLES = (
    "sales_territory", "sales_customer", "sales_order_header", "sales_order_detail",
    "product_master", "bill_of_materials", "employee_master", "work_order",
    "transaction_history", "purchase_order_line", "session_log", "session_changes",
)


def table_path(root: str, name: str) -> str:
    """Path of a stored table: `<root>/<name>.parquet`, else `<root>/<name>`."""
    path = os.path.join(root, f"{name}.parquet")
    if os.path.exists(path) or "://" in root:
        return path
    plain = os.path.join(root, name)
    return plain if os.path.exists(plain) else path


class Tables:
    """Lazy readers of the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self.read(name)
        raise AttributeError(name)
