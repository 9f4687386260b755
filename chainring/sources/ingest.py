"""CSV ingest: headed CSV exports of source tables to typed Parquet tables.

Each requested table is read with its declared column names as text, checked
against the header, cast to the declared types (nested columns from JSON
text) and written. Only an empty field is null; texts such as 'NA' stay text.
A target that was completely written (it has a `_SUCCESS` marker) is kept
unless `overwrite` is set, so a rerun after a stop resumes where it left off.
"""

from __future__ import annotations

import csv
import io
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from chainring.sources.csv_splits import read_csv
from chainring.sources.files import exists
from chainring.sources.schemas import TABLE_DDL, table_schema

STATUS_SCHEMA = "table_name string, status string, rows_loaded bigint"


# Conditions by which Spark reports text that is no table of the declared form.
_UNREADABLE = ("MALFORMED_RECORD_IN_PARSING", "MALFORMED_CSV_RECORD", "CAST_INVALID_INPUT", "CAST_OVERFLOW",
               "NUMERIC_VALUE_OUT_OF_RANGE", "TextParsingException")


def _csv_path(spark: SparkSession, src: str, name: str) -> str | None:
    for candidate in (f"{src}/{name}.csv", f"{src}/{name}"):
        if exists(spark, candidate):
            return candidate
    return None


def _header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV export's header line (of its first part file)."""
    first = (spark.read.text(path).select("value", F.input_file_name().alias("f"))
             .limit(1).collect())
    if not first:
        return []
    return next(csv.reader(io.StringIO(first[0][0])), [])


def typed_from_text(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast all-text columns to a declared schema; nested types parse from JSON."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (StructType, ArrayType, MapType)):
            cols.append(F.from_json(c, f.dataType).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


# Stands in for a quoted empty field while reading, so that it can be told
# apart from an empty (null) field.
_QUOTED_EMPTY = "\u0000empty\u0000"


def read_export_csv(spark: SparkSession, path: str, columns: list[str],
                    null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read a headed CSV with the given column names, every field as text.

    An empty field is null; a quoted empty field ("") is the empty string.
    Texts listed in `null_tokens` (for example 'NA') are also read as null;
    by default none are.
    """
    raw = read_csv(spark, path, columns, emptyValue=_QUOTED_EMPTY)

    def clean(c):
        v = F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c))
        if null_tokens:
            v = F.when(~F.col(c).isin(*null_tokens) | F.col(c).isNull(), v)
        return v.alias(c)
    return raw.select(*[clean(c) for c in columns])


def ingest_table(spark: SparkSession, src: str, dst: str, name: str, overwrite: bool = False,
                 null_tokens: tuple[str, ...] = ()) -> tuple[str, str, int | None]:
    """Load one table; returns (name, status, rows written)."""
    target = os.path.join(dst, name)
    if exists(spark, f"{target}/_SUCCESS") and not overwrite:
        return (name, "kept", None)
    path = _csv_path(spark, src, name)
    if path is None:
        return (name, "missing", None)
    try:
        header = _header(spark, path)
        if name in TABLE_DDL:
            schema = table_schema(name)
            if header != schema.fieldNames():
                return (name, "failed", None)
            typed = typed_from_text(read_export_csv(spark, path, header, null_tokens), schema)
        else:
            # A table without a declared schema loads as text, if its header
            # names every column once.
            if not header or any(not h.strip() for h in header) or len(set(header)) != len(header):
                return (name, "failed", None)
            typed = read_export_csv(spark, path, header, null_tokens)
        typed.write.mode("overwrite").parquet(target)
        rows = spark.read.parquet(target).count()
    except Exception as error:
        # A full disk or a lost executor is no fault of the file.
        if any(condition in str(error) for condition in _UNREADABLE):
            return (name, "failed", None)
        raise
    return (name, "loaded", rows)


def ingest_csv(spark: SparkSession, src: str, dst: str, tables: list[str],
               overwrite: bool = False, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Load each requested table's CSV export and report a status per name.

    Statuses: loaded, missing (no file), failed (unreadable file or header),
    kept (already written and `overwrite` is false). Only empty fields are
    null unless `null_tokens` names texts to read as null too.
    """
    status = [ingest_table(spark, src, dst, name, overwrite, tuple(null_tokens))
              for name in tables]
    return spark.createDataFrame(status, STATUS_SCHEMA)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV: nested columns as JSON text, null as empty."""
    cols = [F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (StructType, ArrayType, MapType)) else
            F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields]
    (df.select(*cols).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
