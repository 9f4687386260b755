"""Row-level changes: apply inserts, updates and deletes by key to a snapshot.

A change set has columns `change_seq`, `op` ('insert', 'update', 'delete') and
the table's columns (a full new row for inserts and updates; only the key for
deletes). Changes apply in `change_seq` order per key: an insert of an
existing key, or an update or delete of a missing key, changes nothing and is
not counted. Only keys that have changes are folded; every other row passes
through untouched by a left anti-join.

A stored table takes changes file by file: only files that hold a changed key
are written anew. Each version of the table is a list of files, most of which
it shares with the version before, so a reader of an old version is not
disturbed and a merge that was cut short leaves no trace in the table.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.sources.files import complete_versions

OPS = ("insert", "update", "delete")


def apply_changes(base: DataFrame, changes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return (new snapshot, one-row counts of rows inserted, updated, deleted).

    Per changed key the ordered changes are folded with `aggregate` over that
    key's own changes, starting from the key's current row (if any).
    """
    cols = base.columns
    row = F.struct(*[F.col(c) for c in cols])
    touched = changes.select(key).distinct()
    current = base.join(touched, key, "left_semi").select(key, row.alias("row"))
    per_key = changes.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        F.col("change_seq").alias("seq"), F.col("op").alias("op"), row.alias("row"))))
        .alias("ch"))
    j = per_key.join(current, key, "left")
    init = F.struct(F.col("row").alias("row"), F.col("row").isNotNull().alias("exists"),
                    F.lit(0).alias("ins"), F.lit(0).alias("upd"), F.lit(0).alias("del"))

    def step(s, c):
        op = c["op"]
        ex = s["exists"]
        ins = (op == "insert") & ~ex
        upd = (op == "update") & ex
        dele = (op == "delete") & ex
        return F.struct(
            F.when(ins | upd, c["row"]).otherwise(s["row"]).alias("row"),
            ((ex | ins) & ~dele).alias("exists"),
            (s["ins"] + ins.cast("int")).alias("ins"), (s["upd"] + upd.cast("int")).alias("upd"),
            (s["del"] + dele.cast("int")).alias("del"))

    folded = j.select(key, F.aggregate("ch", init, step).alias("s"))
    kept = folded.filter(F.col("s.exists")).select(*[F.col(f"s.row.{c}").alias(c) for c in cols])
    untouched = base.join(touched, key, "left_anti")
    snapshot = untouched.unionByName(kept)
    counts = folded.agg(F.coalesce(F.sum("s.ins"), F.lit(0)).cast("bigint").alias("inserted"),
                        F.coalesce(F.sum("s.upd"), F.lit(0)).cast("bigint").alias("updated"),
                        F.coalesce(F.sum("s.del"), F.lit(0)).cast("bigint").alias("deleted"))
    return snapshot, counts


def _plain(path: str) -> str:
    """One spelling for a file: Spark lists local files as file:///a, and names them file:/a beside rows."""
    return unquote(path).replace(":///", ":/")


def _files(frame: DataFrame) -> list[str]:
    return sorted(map(_plain, frame.inputFiles()))


def _save_version(spark: SparkSession, store: str, version: int, files: list[str]) -> None:
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.mode("overwrite").parquet(
        f"{store}/files={version}")


def version_files(spark: SparkSession, store: str, version: int | None = None) -> list[str]:
    """The data files of a version of the table, by default the newest."""
    version = max(complete_versions(spark, store, "files")) if version is None else version
    return [r.file for r in spark.read.parquet(f"{store}/files={version}").collect()]


def start_versions(spark: SparkSession, store: str, table: str) -> None:
    """Begin a versioned table with the files of an unpartitioned Parquet table, which stay where they are."""
    _save_version(spark, store, 0, _files(spark.read.parquet(table)))


def merge_changes(spark: SparkSession, store: str, changes: DataFrame, key: str) -> DataFrame:
    """Apply a change set to the newest version of a stored table, as a new version.

    Returns the one-row counts of rows inserted, updated and deleted. Files
    without a changed key belong to the new version as they are.
    """
    version = max(complete_versions(spark, store, "files"))
    files = version_files(spark, store, version)
    table = spark.read.parquet(*files)
    held = table.select(key, F.col("_metadata.file_path").alias("file")).join(
        changes.select(key).distinct(), key, "left_semi").select("file").distinct()
    touched = {_plain(r.file) for r in held.collect()}
    rewritten = [f for f in files if f in touched]
    base = spark.read.schema(table.schema).parquet(*rewritten) if rewritten else table.limit(0)
    snapshot, counts = apply_changes(base, changes, key)
    data = f"{store}/data={version + 1}"
    snapshot.write.mode("overwrite").parquet(data)
    added = _files(spark.read.schema(table.schema).parquet(data))
    _save_version(spark, store, version + 1, [f for f in files if f not in rewritten] + added)
    return spark.createDataFrame(counts.collect(), counts.schema)


def read_version(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The rows of a version of the table, by default the newest."""
    return spark.read.parquet(*version_files(spark, store, version))
