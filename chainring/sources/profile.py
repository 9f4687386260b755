"""Table profiles: row and column counts, prefix roll-up, one table's description."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.sources.tables import SOURCE_TABLES, Tables


def profile_frames(frames: dict[str, DataFrame]) -> DataFrame:
    """Row count, top-level column count and column names per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))
        for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every stored source table."""
    t = Tables(spark, root)
    return profile_frames({name: t.read(name) for name in SOURCE_TABLES})


def rollup_profile(profile: DataFrame, k: int = 5) -> DataFrame:
    """Tables and rows per name prefix (text before the first '_'), largest k tables each."""
    p = profile.withColumn("prefix", F.substring_index("table_name", "_", 1))
    agg = p.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("table_count"), F.sum("row_count").alias("total_rows"),
        F.array_sort(F.collect_list(F.struct(F.negative("row_count").alias("n"),
                                             F.col("table_name").alias("t")))).alias("_t"))
    return agg.select("prefix", "table_count", "total_rows",
                      F.slice(F.transform("_t", lambda x: x["t"]), 1, k).alias("largest_tables"))


def schema_rollup(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Stored tables summarised by name prefix."""
    return rollup_profile(table_profile(spark, root), k)


def describe_frame(df: DataFrame) -> DataFrame:
    """One row per top-level column: position, name, Spark type, table row count."""
    spark = df.sparkSession
    cols = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(cols, "position int, column_name string, data_type string")
    return meta.withColumn("table_rows", df.agg(F.count(F.lit(1))).scalar())


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows by the first column ascending."""
    return df.orderBy(F.asc_nulls_last(df.columns[0])).limit(n)


def table_description(spark: SparkSession, root: str, table: str = "sales_order_header") -> DataFrame:
    """Columns with types and the row count of one table."""
    return describe_frame(Tables(spark, root).read(table))


def table_sample(spark: SparkSession, root: str, table: str = "sales_order_header",
                 n: int = 5) -> DataFrame:
    """The sample rows that accompany a table's description."""
    return sample_rows(Tables(spark, root).read(table), n)
