"""Streaming jobs equal their batch forms, across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chainring.operators import sessions as S
from chainring.streaming import session_log
from tests.helpers import assert_same_rows
from chainring.streaming.session_log import (
    STREAM_COLUMNS, key_store, log_stream, read_event_sink, read_state, stream_event_log,
    state_tables, stream_session_state,
)


def _split_log(spark, sf0001, folder):
    """Write the sample session log as three files in ingestion order; the
    third file repeats some documents of the first (late copies)."""
    log = spark.read.parquet(os.path.join(sf0001, "session_log.parquet"))
    lo, hi = log.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    cut1 = lo + (hi - lo) / 3
    cut2 = lo + 2 * (hi - lo) / 3
    parts = [log.filter(F.col("ingested_at") < cut1),
             log.filter((F.col("ingested_at") >= cut1) & (F.col("ingested_at") < cut2)),
             log.filter(F.col("ingested_at") >= cut2).unionByName(
                 log.filter(F.col("ingested_at") < cut1).limit(50))]
    return parts, log


def _drop(df, path):
    """Add one Parquet file to a streamed folder (written aside, then moved in)."""
    stage = os.path.join(os.path.dirname(os.path.dirname(path)), "stage-" + os.path.basename(path))
    df.coalesce(1).write.parquet(stage)
    part = [f for f in os.listdir(stage) if f.endswith(".parquet")][0]
    os.rename(os.path.join(stage, part), path + ".parquet")


def test_event_stream_equals_batch_after_restart(spark, sf0001, tmp_path):
    parts, log = _split_log(spark, sf0001, tmp_path)
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    os.makedirs(src)
    _drop(parts[0], os.path.join(src, "a"))
    _drop(parts[1], os.path.join(src, "b"))
    stream_event_log(log_stream(spark, src), sink, ckpt).awaitTermination()
    _drop(parts[2], os.path.join(src, "c"))
    stream_event_log(log_stream(spark, src), sink, ckpt).awaitTermination()
    got = read_event_sink(spark, sink)
    want = S.parse_events(log).filter(~F.coalesce("partial", F.lit(False))).select(
        *STREAM_COLUMNS).dropDuplicates(["session_id", "event_id"])
    assert got.count() == got.dropDuplicates(["session_id", "event_id"]).count()
    assert_same_rows(got.collect(), want.collect())


@pytest.mark.parametrize("lookups", [0, 5000])
def test_an_event_that_returns_in_another_month_is_written_once(spark, sf0001, tmp_path, monkeypatch, lookups):
    monkeypatch.setattr(session_log, "MERGED_BATCHES", 2)
    monkeypatch.setattr(session_log, "SINGLE_LOOKUPS", lookups)
    log = spark.read.parquet(os.path.join(sf0001, "session_log.parquet")).filter("event_id is not null")
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    os.makedirs(src)
    for n, part in enumerate(log.randomSplit([1.0] * 6, seed=7)):
        _drop(part, os.path.join(src, f"f{n}"))
    stream_event_log(log_stream(spark, src, max_files=1), sink, ckpt).awaitTermination()
    before = read_event_sink(spark, sink).count()
    assert before == read_event_sink(spark, sink).select("session_id", "event_id").distinct().count() > 0
    # Made up for the test: the same events, three months later.
    _drop(log.withColumn("ts_epoch", F.col("ts_epoch") + 90 * 86400), os.path.join(src, "g"))
    stream_event_log(log_stream(spark, src), sink, ckpt).awaitTermination()
    assert read_event_sink(spark, sink).count() == before
    # Seven batches are found in three tables of keys.
    assert [os.path.basename(t) for t in state_tables(spark, key_store(sink))] == ["merged-4=0", "merged-2=4", "batch=6"]


def test_state_stream_equals_batch_fold(spark, sf0001, tmp_path):
    parts, log = _split_log(spark, sf0001, tmp_path)
    src, store, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    os.makedirs(src)
    # Newest files first, so older writes arrive late and must not win.
    _drop(parts[2], os.path.join(src, "a"))
    stream_session_state(log_stream(spark, src), store, ckpt).awaitTermination()
    _drop(parts[1], os.path.join(src, "b"))
    _drop(parts[0], os.path.join(src, "c"))
    stream_session_state(log_stream(spark, src, max_files=1), store, ckpt).awaitTermination()
    got = read_state(spark, store)
    want = S.fold_state(S.events_with_parts(log))
    assert_same_rows(got.collect(), want.collect())


def test_merged_state_equals_batch_fold_after_a_cut_merge(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(session_log, "MERGED_BATCHES", 2)
    log = spark.read.parquet(os.path.join(sf0001, "session_log.parquet"))
    src, store, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    os.makedirs(src)
    for n, part in enumerate(log.randomSplit([1.0] * 5, seed=7)):
        _drop(part, os.path.join(src, f"f{n}"))
    stream_session_state(log_stream(spark, src, max_files=1), store, ckpt).awaitTermination()
    want = S.fold_state(S.events_with_parts(log)).collect()
    assert [os.path.basename(t) for t in state_tables(spark, store)] == ["merged-4=0", "batch=4"]
    assert_same_rows(read_state(spark, store).collect(), want)
    # A merge without its success marker was cut short: the smaller tables stand in for it.
    os.rename(os.path.join(store, "merged-4=0", "_SUCCESS"), str(tmp_path / "marker"))
    assert [os.path.basename(t) for t in state_tables(spark, store)] == [
        "merged-2=0", "merged-2=2", "batch=4"]
    assert_same_rows(read_state(spark, store).collect(), want)
