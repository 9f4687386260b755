"""Result normalisation, CSV export with a manifest, read-back and retention listing."""

from __future__ import annotations

import csv
import io
import os
import uuid
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, FloatType, LongType, StringType, StructField, StructType, TimestampNTZType,
    TimestampType,
)

from chainring.functions.columns import utc
from chainring.operators.sessions import parse_turns
from chainring.sources.tables import Tables

MIN_EXPORT_ROWS = 5          # results of more rows than this are exported
RETENTION_DAYS = 7
READ_ROWS = 4096             # rows of exported files that are held at once

MANIFEST_SCHEMA = StructType([
    StructField("message_id", StringType()), StructField("blob_path", StringType()),
    StructField("filename", StringType()), StructField("format", StringType()),
    StructField("record_count", LongType()), StructField("file_size_bytes", LongType()),
])


def normalize_result(df: DataFrame) -> DataFrame:
    """Dates and timestamps become 'yyyy-MM-dd' text; floating NaN becomes null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (TimestampType, TimestampNTZType, DateType)):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.when(~F.isnan(c), c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def result_normalization(spark: SparkSession, root: str) -> DataFrame:
    """The work-order table made safe to export."""
    return normalize_result(Tables(spark, root).work_order)


def _write_results(root: str, prefix: str, columns: list[str]):
    """An Arrow function writing each result of a stream sorted by result as one headed CSV file.

    Rows go to the file as they come. A file gets its name once it is complete.
    """
    def write_one(fs: pafs.FileSystem, base: str, message: str, rows: Iterator[tuple]) -> dict:
        filename = f"result_{message}_{uuid.uuid5(uuid.NAMESPACE_URL, prefix + message).hex[:8]}.csv"
        folder = f"{base}/{prefix}/{message}"
        fs.create_dir(folder, recursive=True)
        part, count = f"{folder}/.{filename}.{uuid.uuid4().hex}", 0
        try:
            with fs.open_output_stream(part) as out, io.TextIOWrapper(out, "utf-8", newline="") as text:
                lines = csv.writer(text, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
                lines.writerow(columns)
                for count, row in enumerate(rows, 1):
                    lines.writerow(["" if v is None else v for v in row[1:]])
            size = fs.get_file_info(part).size
            fs.move(part, f"{folder}/{filename}")
        except BaseException:
            if fs.get_file_info(part).type == pafs.FileType.File:
                fs.delete_file(part)
            raise
        return {"message_id": message, "blob_path": f"{prefix}/{message}/{filename}", "filename": filename,
                "format": "csv", "record_count": count, "file_size_bytes": size}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(root) if "://" in root else (
            pafs.LocalFileSystem(), os.path.abspath(root))
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for message, result in groupby(rows, key=itemgetter(0)):
            yield pa.RecordBatch.from_pylist([write_one(fs, base, message, result)])
    return write


def export_results(results: DataFrame, message_col: str, root: str, user: str | None,
                   session: str, as_of: str, min_rows: int = MIN_EXPORT_ROWS) -> DataFrame:
    """Export every result (rows sharing `message_col`) of more than `min_rows` rows.

    Each result becomes one headed UTF-8 CSV under `<user>/<session>/<message>/`
    (or `<session>/<message>/` without a user). A task streams its results to
    their files, so a result may be larger than its memory; an attempt that
    fails leaves no file. The returned manifest has one row per file. Values
    are written as Spark renders them as text; null is an empty field.
    """
    columns = [c for c in results.columns if c != message_col]
    text = results.select(F.col(message_col).cast("string").alias("_message"),
                          *[F.col(c).cast("string").alias(c) for c in columns])
    sizes = text.groupBy("_message").agg(F.count(F.lit(1)).alias("_n"))
    big = text.join(sizes.filter(F.col("_n") > min_rows), "_message", "left_semi")
    prefix = f"{user}/{session}" if user else session
    manifest = big.repartition("_message").sortWithinPartitions("_message") \
        .mapInArrow(_write_results(root, prefix, columns), MANIFEST_SCHEMA)
    stamp = utc(as_of)
    return manifest.select("*", stamp.alias("generated_at"),
                           (stamp + F.expr(f"INTERVAL {RETENTION_DAYS} DAYS")).alias("expires_at"))


def _export_folder(spark: SparkSession) -> str:
    from chainring.session import scratch_path
    return scratch_path(spark, f"exports-{uuid.uuid4().hex}")


def export_order_lines(spark: SparkSession, root: str,
                       as_of: str = "2026-01-01T00:00:00Z") -> tuple[str, str]:
    """Export each sales order's lines as one result; returns (folder, manifest path).

    The manifest is written as a table beside the exported files.
    """
    out = _export_folder(spark)
    lines = Tables(spark, root).sales_order_detail
    manifest = export_results(lines.withColumn("_order", F.col("sales_order_id")), "_order",
                              out, "export", "orders", as_of)
    manifest_path = os.path.join(out, "_manifest")
    manifest.write.parquet(manifest_path)
    return out, manifest_path


def result_export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of the per-order exports of sales order lines."""
    _, manifest = export_order_lines(spark, root)
    return spark.read.parquet(manifest)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Exported CSV files under a folder as all-text records; empty fields read as ''."""
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("inferSchema", False).option("recursiveFileLookup", True)
          .option("pathGlobFilter", "*.csv").csv(path))
    return df.na.fill("")


def _read_results(root: str, columns: list[str]):
    """An Arrow function reading the files of a stream of `blob_path` as rows of text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(root) if "://" in root else (
            pafs.LocalFileSystem(), os.path.abspath(root))
        csv.field_size_limit(2**31 - 1)

        def rows() -> Iterator[list[str]]:
            for path in (path for batch in batches for path in batch.column(0).to_pylist()):
                with fs.open_input_stream(f"{base}/{path}") as file, io.TextIOWrapper(file, "utf-8", newline="") as text:
                    lines = csv.reader(text)
                    if (header := next(lines)) != columns:
                        raise ValueError(f"{path} has the columns {header}, not {columns}")
                    yield from lines

        every = rows()
        while some := list(islice(every, READ_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*some)], names=columns)
    return read


def read_exported(manifest: DataFrame, root: str, columns: list[str]) -> DataFrame:
    """The files of a manifest as all-text records; empty fields read as ''.

    `root` is the folder they were exported to, `columns` their header. Tasks
    open the files by their paths, so no folder is listed, however many there are.
    """
    paths = manifest.select("blob_path")
    n = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return paths.repartition(n, "blob_path").mapInArrow(
        _read_results(root, columns), StructType([StructField(c, StringType()) for c in columns]))


def export_read_back(spark: SparkSession, root: str) -> DataFrame:
    """The exported order lines read back as text."""
    folder, manifest = export_order_lines(spark, root)
    return read_exported(spark.read.parquet(manifest), folder, Tables(spark, root).sales_order_detail.columns)


def expired_exports(turns: DataFrame, as_of: str, session_id: str | None = None) -> DataFrame:
    """Exported files older than the retention period (listed, never deleted)."""
    t = turns.filter(F.col("csv_file_url").isNotNull())
    if session_id is not None:
        t = t.filter(F.col("session_id") == session_id)
    limit = utc(as_of) - F.expr(f"INTERVAL {RETENTION_DAYS} DAYS")
    t = t.filter(F.col("created_at") < limit)
    first = t.groupBy("csv_file_url").agg(F.min_by(F.struct("session_id", "turn_id", "created_at"),
                                                   F.struct("created_at", "doc_id")).alias("e"))
    return first.select("csv_file_url", "e.session_id", "e.turn_id", "e.created_at",
                        (F.col("e.created_at") + F.expr(f"INTERVAL {RETENTION_DAYS} DAYS"))
                        .alias("expires_at"))


def expired_export_listing(spark: SparkSession, root: str, as_of: str = "2026-01-01T00:00:00Z",
                           session_id: str | None = None) -> DataFrame:
    """Exports recorded in the session log that have passed the retention period."""
    return expired_exports(parse_turns(Tables(spark, root).session_log), as_of, session_id)
