"""Streaming forms of the event-log append and the session-state fold.

Both jobs read the session log as a file stream and process each micro-batch
with `foreachBatch`, writing one folder per batch id. A replayed batch (after
a failure or a restart from the checkpoint) overwrites its own folder, so the
sinks are exactly-once. Neither job keeps unbounded in-memory streaming state:

- the event log deduplicates against the keys of all events in its sink, so
  copies are caught however late they arrive and whatever time they carry (no
  watermark can drop them). The keys lie in sorted tables with Bloom filters,
  so a batch of few events skips nearly all of what it reads;
- the state table appends, per batch, the winning write of each key it touched
  with its order key (event time, event id, position); the current state is
  the greatest write per key, so a late but newer write still wins. Runs of
  `MERGED_BATCHES` batches are merged, and runs of merged tables again, so a
  read opens few tables however many batches there were. Key tables are merged
  in the same way.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainring.operators.sessions import events_with_parts, parse_events
from chainring.session import scratch_path
from chainring.sources.files import complete_versions, is_file
from chainring.sources.schemas import table_schema
from chainring.sources.tables import table_path

#: State tables that are merged into one of the next size.
MERGED_BATCHES = 16
#: Batches of at most so many events look their keys up one by one, with the help of the Bloom filters.
SINGLE_LOOKUPS = 5000
#: New files that one micro-batch takes at most, so that a long log is read in steps.
FILES_PER_BATCH = 1000

STREAM_COLUMNS = ("event_id", "doc_id", "session_id", "user_id", "author", "event_time",
                  "part_count", "call_names")


def log_stream(spark: SparkSession, path: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """The session log as a stream of new Parquet files under `path`.

    A single-file path streams its folder restricted to that file name.
    """
    reader = spark.readStream.schema(table_schema("session_log")).option(
        "maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def key_store(sink: str) -> str:
    """The folder of an event sink that holds the keys of its events."""
    return os.path.join(sink, "_keys")


def _write_keys(keys: DataFrame, path: str) -> None:
    keys.select("key", "session_id", "event_id").repartitionByRange("key").sortWithinPartitions("key") \
        .write.mode("overwrite").option("parquet.bloom.filter.enabled#key", "true").parquet(path)


def _unseen(events: DataFrame, tables: list[str]) -> DataFrame:
    """The events whose keys are in none of the key tables."""
    if not tables:
        return events
    spark = events.sparkSession
    written = spark.read.parquet(*tables)
    few = events.select("key").limit(SINGLE_LOOKUPS + 1).collect()
    if len(few) <= SINGLE_LOOKUPS:
        # A micro-batch has a session of its own, so this setting stays with the stream.
        spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", SINGLE_LOOKUPS)
        written = written.filter(F.col("key").isin([r.key for r in few]))
    return events.join(written, ["key", "session_id", "event_id"], "left_anti")


def _append_events(sink: str):
    keys = key_store(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        e = parse_events(batch).filter(~F.coalesce(F.col("partial"), F.lit(False)))
        e = e.select(*STREAM_COLUMNS).dropDuplicates(["session_id", "event_id"]) \
            .withColumn("key", F.xxhash64("session_id", "event_id"))
        path = os.path.join(sink, f"batch={batch_id}")
        _unseen(e, state_tables(spark, keys, end=batch_id)) \
            .withColumn("event_month", F.date_format("event_time", "yyyy-MM")) \
            .write.mode("overwrite").partitionBy("event_month").parquet(path)
        added = spark.read.schema("key long, session_id string, event_id string").parquet(path)
        _write_keys(added, os.path.join(keys, f"batch={batch_id}"))
        merge_tables(spark, keys, batch_id, _write_keys)
    return write


def stream_event_log(stream: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append every non-partial event of the stream once per (session_id, event_id)."""
    w = stream.writeStream.foreachBatch(_append_events(sink)).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_event_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The appended events of a sink written by `stream_event_log`."""
    batches = complete_versions(spark, sink, "batch")
    if not batches:
        return spark.createDataFrame([], parse_events_schema(spark)).select(*STREAM_COLUMNS)
    df = spark.read.option("basePath", sink).parquet(
        *[os.path.join(sink, f"batch={b}") for b in batches])
    return df.select(*STREAM_COLUMNS)


def parse_events_schema(spark: SparkSession):
    empty = spark.createDataFrame([], table_schema("session_log"))
    return parse_events(empty).schema


def _winning_writes(events: DataFrame) -> DataFrame:
    d = events.filter(~F.coalesce(F.col("partial"), F.lit(False))).select(
        "session_id", "event_time", "event_id", F.posexplode("state_delta").alias("pos", "d"))
    w = F.struct(F.col("event_time").alias("t"), F.col("event_id").alias("e"),
                 F.col("pos").alias("p"), F.col("d.value").alias("v"))
    return d.select("session_id", F.col("d.key").alias("state_key"), w.alias("w"))


def _newest(writes: DataFrame) -> DataFrame:
    return writes.groupBy("session_id", "state_key").agg(F.max("w").alias("w"))


def state_tables(spark: SparkSession, store: str, start: int = 0, end: int | None = None,
                 largest: int | None = None) -> list[str]:
    """The fewest finished tables that hold the rows of batches start..end-1.

    `batch=<n>` holds one batch, `merged-<size>=<n>` those from n to n+size-1.
    """
    finished = {1: set(complete_versions(spark, store, "batch"))}
    end = max(finished[1], default=-1) + 1 if end is None else end
    size = MERGED_BATCHES
    while size <= min(end - start, largest or end):
        finished[size] = set(complete_versions(spark, store, f"merged-{size}"))
        size *= MERGED_BATCHES
    tables, at = [], start
    while at < end:
        size = max((s for s, firsts in finished.items() if at in firsts and at + s <= end), default=0)
        if size:
            tables.append(os.path.join(store, f"batch={at}" if size == 1 else f"merged-{size}={at}"))
        at += size or 1
    return tables


def merge_tables(spark: SparkSession, store: str, batch_id: int, write: Callable[[DataFrame, str], None]) -> None:
    """Merge the runs of tables that end with this batch; `write` stores the rows of a run as one table.

    The merged tables stay, so a reader or a replayed batch still finds them; a
    merge that was cut short has no success marker and is ignored until redone.
    """
    end, size = batch_id + 1, MERGED_BATCHES
    while end % size == 0:
        first = end - size
        if first not in complete_versions(spark, store, f"merged-{size}"):
            parts = state_tables(spark, store, first, end, largest=size // MERGED_BATCHES)
            write(spark.read.parquet(*parts), os.path.join(store, f"merged-{size}={first}"))
        size *= MERGED_BATCHES


def _write_newest(writes: DataFrame, path: str) -> None:
    _newest(writes).write.mode("overwrite").parquet(path)


def _upsert_state(store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_newest(_winning_writes(events_with_parts(batch)), os.path.join(store, f"batch={batch_id}"))
        merge_tables(batch.sparkSession, store, batch_id, _write_newest)
    return write


def stream_session_state(stream: DataFrame, store: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the per-(session, key) state table up to date as events arrive.

    Each micro-batch appends only the keys it changed, each with the order key
    of its winning write; the current state is the greatest write per key over
    all appended rows, so late but newer writes win and a batch costs writes
    in proportion to its own size.
    """
    w = stream.writeStream.foreachBatch(_upsert_state(store)).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_state(spark: SparkSession, store: str) -> DataFrame:
    """The current state table written by `stream_session_state`."""
    tables = state_tables(spark, store)
    if not tables:
        return spark.createDataFrame(
            [], "session_id string, state_key string, state_value string, set_at timestamp")
    return _newest(spark.read.parquet(*tables)).select(
        "session_id", "state_key", F.col("w.v").alias("state_value"), F.col("w.t").alias("set_at"))


def event_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole session log into an append-only event table and read it."""
    base = scratch_path(spark, f"event-log-stream-{os.urandom(6).hex()}")
    q = stream_event_log(log_stream(spark, table_path(root, "session_log")),
                         os.path.join(base, "sink"), os.path.join(base, "checkpoint"))
    q.awaitTermination()
    return read_event_sink(spark, os.path.join(base, "sink"))


def session_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole session log into the session-state table and read it."""
    base = scratch_path(spark, f"session-state-stream-{os.urandom(6).hex()}")
    q = stream_session_state(log_stream(spark, table_path(root, "session_log")),
                             os.path.join(base, "state"), os.path.join(base, "checkpoint"))
    q.awaitTermination()
    return read_state(spark, os.path.join(base, "state"))
