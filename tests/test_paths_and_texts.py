"""Stores given as URIs, and texts that once were read wrongly."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chainring.functions.similarity import gestalt_ratio_py
from chainring.operators.entities import normalize_probes
from chainring.operators.sessions import audit_statements, parse_turns, session_snapshot, upsert_snapshot
from chainring.sources.ingest import ingest_csv
from chainring.sources.schemas import table_schema
from chainring.streaming import session_log as streams


def test_snapshot_in_two_batches_equals_one(spark, sf0001, tmp_path):
    changes = spark.read.parquet(f"{sf0001}/session_changes.parquet")
    middle = changes.approxQuantile("change_seq", [0.5], 0.0)[0]
    store = f"file://{tmp_path}/store"
    upsert_snapshot(spark, changes.where(F.col("change_seq") <= middle), store)
    path = upsert_snapshot(spark, changes, store)
    ids = {r.session_id for r in spark.read.parquet(path).collect()}
    assert ids == {r.session_id for r in session_snapshot(spark, sf0001).collect()}


def test_event_stream_into_a_uri(spark, sf0001, tmp_path):
    sink, checkpoint = f"file://{tmp_path}/sink", f"file://{tmp_path}/checkpoint"
    log = f"file://{sf0001}/session_log.parquet"
    streams.stream_event_log(streams.log_stream(spark, log), sink, checkpoint).awaitTermination()
    assert streams.read_event_sink(spark, sink).count() == streams.event_log_stream(spark, sf0001).count() > 0


def test_ingest_from_a_uri_keeps_finished_tables(spark, tmp_path):
    (tmp_path / "colours.csv").write_text("id,name\n1,red\n2,blue\n")
    source, target = f"file://{tmp_path}", f"file://{tmp_path}/out"
    first = ingest_csv(spark, source, target, ["colours", "absent"]).collect()
    assert [(r.status, r.rows_loaded) for r in first] == [("loaded", 2), ("missing", None)]
    assert ingest_csv(spark, source, target, ["colours"]).first().status == "kept"


@pytest.mark.parametrize("code, statement", [
    ('run_sql("SELECT \'' + "x" * 1_000_000 + '\'")', "SELECT '" + "x" * 1_000_000 + "'"),
    ("run_sql('SELECT " + r"\'a\'" * 10_000 + "')", "SELECT " + "'a'" * 10_000),
    ('run_sql(f"SELECT 1")', "SELECT 1"),
    ('run_sql("""SELECT "a"\nFROM t""")', 'SELECT "a"\nFROM t'),
], ids=["long literal", "many escapes", "prefixed", "triple quotes"])
def test_audited_literals(spark, code, statement):
    calls = spark.createDataFrame([(code,)], "code string")
    assert audit_statements(calls).first().statement == statement


@pytest.mark.parametrize("value, text", [("42d", "42d"), ("7F", "7f"), ("42.0", "42"), ("1e20", "1" + "0" * 20),
                                         ("1.5", "1.5"), (" x", " x")])
def test_number_probes(spark, value, text):
    probe = spark.createDataFrame([("1", "product", value)], "probe_id string, entity_name string, entity_value string")
    assert normalize_probes(probe).first().p == text


def test_similarity_counts_frequent_characters_in_long_texts():
    assert gestalt_ratio_py("ab" * 125, "ab" * 125 + "c") == pytest.approx(500 / 501)


def test_turn_times_without_zone_are_utc(spark):
    schema = table_schema("session_log")
    rows = [json.dumps({"doc_id": str(i), "document_type": "conversation_turn", "session_id": "s",
                        "ingested_at": "2024-05-02T00:00:00Z",
                        "turn": {"turn_id": str(i), "created_at": at}})
            for i, at in enumerate(["2024-05-01T10:00:00", "2024-05-01 10:00:00Z", "2024-05-01T12:00:00+02:00"])]
    log = spark.createDataFrame([(r,) for r in rows], "j string").select(F.from_json("j", schema).alias("d")).select("d.*")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {r[0] for r in parse_turns(log).select(F.unix_timestamp("created_at")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {1714557600}
