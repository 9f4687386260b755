"""Rows of large CSV files whose quoted fields may hold line breaks, read by many tasks.

A task that starts in the middle of a file can't see whether it starts inside
a quoted field. A first scan therefore counts the quotes in each byte range; an
odd count before a range means that it starts inside a field. If no field holds
a line break, Spark's own reader does the rest. Otherwise a second scan puts
lines together to records, and the few records that cross from one range into
the next are put together from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: How fields are written: quotes are doubled, and all blanks belong to the field.
FORM = {"escape": '"', "mode": "FAILFAST", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false"}

_SPLIT_SIZE = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
_FEWEST_SPLITS = "spark.sql.files.minPartitionNum"
_PIECES = "file long, start long, opens int, value string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with the file and byte range that they start in.

    Ranges must be the same in every scan, also if executors come or go. A
    session of its own fixes their number and leaves the caller's settings alone.
    """
    reader = spark.newSession()
    for key in _SPLIT_SIZE:
        reader.conf.set(key, spark.conf.get(key))
    reader.conf.set(_FEWEST_SPLITS, spark.conf.get(_FEWEST_SPLITS, None) or str(spark.sparkContext.defaultParallelism))
    return reader.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def _pieces(inside: set[tuple[int, int]], complete: bool):
    """Put lines together to records.

    Returns either the complete records of each range, or the pieces that reach
    over its borders: `opens` is 1 for the beginning of a record, else 0.
    `inside` names the ranges that start inside a field.
    """
    def batch(file: int, start: int, opens: int, values: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(values), x, kind)) for x, kind in ((file, "i8"), (start, "i8"), (opens, "i4"))]
            + [values.cast(pa.string())], names=["file", "start", "opens", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, quoted, header, foreign = None, [], False, False, False
        for lines in batches:
            file, start = (lines.column(c).to_numpy() for c in ("file", "start"))
            cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(file)]):
                if a == b:
                    continue
                if at != (file[a], start[a]):
                    if held and not complete:
                        yield batch(*at, int(not foreign), pa.array(["\n".join(held)]))
                    at = (file[a], start[a])
                    held, header = [], start[a] == 0
                    quoted = foreign = (int(file[a]), int(start[a])) in inside
                values = lines.column("value").slice(a, b - a)
                odd = pc.count_substring(values, '"').to_numpy() & 1
                after = (np.cumsum(odd) + quoted) % 2
                ends = np.flatnonzero(after == 0) + 1
                quoted = bool(after[-1])
                if not len(ends):
                    held += values.to_pylist()
                    continue
                first = pa.array(["\n".join([*held, *values[:ends[0]].to_pylist()])])
                held = values[ends[-1]:].to_pylist()
                if foreign and not complete:
                    yield batch(*at, 0, first)
                if complete:
                    rest = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), "\n")
                    records = pa.concat_arrays([first, rest.cast(pa.string())])
                    yield batch(*at, 1, records[int(foreign or header):])
                foreign = header = False
        if held and not complete:
            yield batch(*at, int(not foreign), pa.array(["\n".join(held)]))

    return run


def read_csv(spark: SparkSession, path: str, columns: list[str], **options: str) -> DataFrame:
    """All fields of a headed CSV file, or a folder of them, as text.

    Lines end in a line feed, with or without a carriage return. Each file's
    first record is its header. A file is scanned twice, or three times if
    fields hold line breaks.
    """
    form = FORM | options
    schema = StructType([StructField(c, StringType()) for c in columns])
    lines = _lines(spark, path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    ranges = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"), F.max(quotes % 2).alias("breaks"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each range of a file.
    found = ranges.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier) % 2, F.lit(0))) \
        .where("breaks = 1 or inside = 1").select("file", "start", "inside").collect()
    if not found:
        return spark.read.schema(schema).options(header=True, **form).csv(path)
    inside = {(r.file, r.start) for r in found if r.inside}
    records = lines.mapInArrow(_pieces(inside, True), _PIECES).select("value")
    if inside:
        order = Window.partitionBy("file").orderBy("start", "opens")
        records = records.unionByName(
            lines.mapInArrow(_pieces(inside, False), _PIECES)
            .withColumn("record", F.sum("opens").over(order)).groupBy("file", "record")
            .agg(F.array_sort(F.collect_list(F.struct("start", "opens", "value"))).alias("pieces"))
            .select(F.array_join("pieces.value", "\n").alias("value")))
    names = ", ".join("`{}` string".format(c.replace("`", "``")) for c in columns)
    record = F.regexp_replace("value", "\r$", "")
    return records.select(record.alias("value")).where("value <> ''") \
        .select(F.from_csv("value", names, form | {"multiLine": "true"}).alias("row")).select("row.*")
