"""CSV ingest, export and read-back, normalisation, profiles and row merges."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainring.sources import changes, export, ingest, profile
from chainring.sources.tables import SOURCE_TABLES, Tables


def test_csv_round_trip_and_statuses(spark, sf0001, tmp_path):
    src, dst = str(tmp_path / "csv"), str(tmp_path / "tables")
    t = Tables(spark, sf0001)
    for name in SOURCE_TABLES:
        ingest.write_csv_export(t.read(name), os.path.join(src, f"{name}.csv"))
    # A deliberately broken header, made up for the test.
    with open(os.path.join(src, "broken.csv"), "w", encoding="utf-8") as f:
        f.write('a,,"b\n1,2,3\n')
    names = list(SOURCE_TABLES) + ["absent", "broken"]
    status = {r.table_name: (r.status, r.rows_loaded)
              for r in ingest.ingest_csv(spark, src, dst, names).collect()}
    assert status["absent"] == ("missing", None) and status["broken"] == ("failed", None)
    for name in SOURCE_TABLES:
        assert status[name][0] == "loaded"
        a, b = t.read(name), spark.read.parquet(os.path.join(dst, name))
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    again = ingest.ingest_csv(spark, src, dst, ["work_order"]).collect()
    assert again[0].status == "kept"


def test_only_empty_fields_are_null(spark, tmp_path):
    # Made-up CSV text with the texts NA, an empty field and a quoted multi-line field.
    path = tmp_path / "t.csv"
    path.write_text('work_order_id,scrap_reason\n1,NA\n2,\n3,"a, ""b""\nc"\n', encoding="utf-8")
    df = ingest.read_export_csv(spark, str(path), ["work_order_id", "scrap_reason"])
    got = {r.work_order_id: r.scrap_reason for r in df.collect()}
    assert got == {"1": "NA", "2": None, "3": 'a, "b"\nc'}
    tokens = ingest.read_export_csv(spark, str(path), ["work_order_id", "scrap_reason"], ("NA",))
    assert {r.work_order_id: r.scrap_reason for r in tokens.collect()}["1"] is None


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, end):
    # Made-up fields with quotes, commas and line breaks, some longer than a task's part of the file.
    fields = [None, "", "NA", "x,y", 'say "hi"', "two\nlines", '\n\n"\n', "é\r\nb", " pad ", "z\n" * 900]
    rows = [(str(i), fields[i * i % 10], f'm,"{i}"\n' if i % 7 == 0 else "plain") for i in range(1500)]
    with open(tmp_path / "t.csv", "w", encoding="utf-8", newline="") as file:
        for row in [("id", "note", "ot\nher"), *rows]:
            quoted = ("" if v is None else '"' + v.replace('"', '""') + '"' for v in row)
            file.write(",".join(quoted) + end)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for part in (700, 9000):
            spark.conf.set("spark.sql.files.maxPartitionBytes", part)
            read = ingest.read_export_csv(spark, str(tmp_path), ["id", "note", "other"])
            assert read.rdd.getNumPartitions() > 10
            assert sorted((int(r.id), *r[1:]) for r in read.collect()) == [(int(i), *r) for i, *r in rows]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_export_manifest_and_read_back(spark, tmp_path):
    rows = [(i // 10, i, "x,\"y\"" if i % 3 else None) for i in range(35)] + [(9, 100, "z")]
    df = spark.createDataFrame(rows, "result long, line long, note string")
    manifest = export.export_results(df, "result", str(tmp_path), "u", "s",
                                     "2026-01-01T00:00:00Z").collect()
    assert sorted(m.message_id for m in manifest) == ["0", "1", "2"]
    for m in manifest:
        path = os.path.join(tmp_path, m.blob_path)
        assert m.blob_path.startswith(f"u/s/{m.message_id}/") and m.filename.endswith(".csv")
        assert os.path.getsize(path) == m.file_size_bytes
        with open(path, encoding="utf-8", newline="") as f:
            assert len(list(csv.reader(f))) - 1 == m.record_count == 10
        assert m.expires_at - m.generated_at == dt.timedelta(days=7)
    back = export.read_export(spark, str(tmp_path))
    assert back.count() == 30
    assert back.filter(F.col("note") == "").count() == 10
    assert back.filter(F.col("note") == 'x,"y"').count() == 20


def test_exported_files_are_read_by_their_manifest(spark, tmp_path):
    notes = ['x,"y"', "two\r\nlines\n", "", None, " spaces ", "é" * 200_000]
    df = spark.createDataFrame([(i % 2, i, notes[i % 6]) for i in range(24)], "result long, line long, note string")
    manifest = export.export_results(df, "result", str(tmp_path), "u", "s", "2026-01-01T00:00:00Z")
    manifest = spark.createDataFrame(manifest.collect(), manifest.schema)
    (tmp_path / "u" / "s" / "0" / "other.csv").write_text("a file that no manifest names\n")
    back = export.read_exported(manifest, str(tmp_path), ["line", "note"]).collect()
    assert sorted((int(r.line), r.note) for r in back) == [(i, notes[i % 6] or "") for i in range(24)]
    with pytest.raises(Exception, match="has the columns"):
        export.read_exported(manifest, str(tmp_path), ["note", "line"]).collect()


def test_results_stream_to_their_files_and_failed_attempts_leave_none(tmp_path):
    def batches(fail):
        for n in range(4):  # the first result spans three batches
            yield pa.RecordBatch.from_pydict({"_message": ["a" if n < 3 else "b"] * 5, "x": ["1"] * 5})
            if fail and n == 1:
                raise OSError("lost")

    write = export._write_results(str(tmp_path), "s", ["x"])
    with pytest.raises(OSError):
        list(write(batches(True)))
    assert not [f for _, _, files in os.walk(tmp_path) for f in files]
    rows = [r for b in write(batches(False)) for r in b.to_pylist()]
    assert [(r["message_id"], r["record_count"]) for r in rows] == [("a", 15), ("b", 5)]
    assert sorted(f for _, _, files in os.walk(tmp_path) for f in files) == [r["filename"] for r in rows]


def test_normalize_result(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 6, 7, 8), float("nan"), None)],
                               "t timestamp_ntz, x double, s string")
    r = export.normalize_result(df).collect()[0]
    assert (r.t, r.x, r.s) == ("2024-05-06", None, None)


def test_apply_changes_law(spark):
    base = spark.createDataFrame([(i, f"v{i}") for i in range(1, 11)], "id long, v string")
    ch = spark.createDataFrame([
        (1, "delete", 7, None), (2, "update", 3, "new"), (3, "insert", 11, "n11"),
        (4, "insert", 1, "dup"), (5, "update", 99, "ghost"), (6, "delete", 99, None),
        (7, "delete", 11, None), (8, "insert", 11, "again")],
        "change_seq long, op string, id long, v string")
    snap, counts = changes.apply_changes(base, ch, "id")
    c = counts.collect()[0]
    assert (c.inserted, c.updated, c.deleted) == (2, 1, 2)
    got = {r.id: r.v for r in snap.collect()}
    assert snap.count() == 10 - c.deleted + c.inserted
    assert got[3] == "new" and got[1] == "v1" and 7 not in got and got[11] == "again"


def test_a_merge_keeps_files_without_changed_keys(spark, tmp_path):
    table, store = str(tmp_path / "a table"), str(tmp_path / "the store")
    base = spark.range(100).selectExpr("id", "concat('v', id) as v")
    base.repartitionByRange(10, "id").write.parquet(table)
    changes_made = spark.createDataFrame([(1, "update", 3, "new"), (2, "delete", 5, None), (3, "insert", 500, "more"),
                                          (4, "delete", 999, None)], "change_seq long, op string, id long, v string")
    changes.start_versions(spark, store, table)
    counts = changes.merge_changes(spark, store, changes_made, "id").collect()
    assert [tuple(r) for r in counts] == [(1, 1, 1)]
    before, after = (changes.version_files(spark, store, n) for n in (0, 1))
    assert len(before) == 10 and len(set(before) & set(after)) == 9
    expected = changes.apply_changes(base, changes_made, "id")[0].collect()
    assert sorted(changes.read_version(spark, store).collect()) == sorted(expected)
    assert changes.read_version(spark, store, 0).count() == 100
    # Changes that no file holds, and none at all, rewrite nothing.
    changes.merge_changes(spark, store, changes_made.filter("id = 999"), "id")
    changes.merge_changes(spark, store, changes_made.filter("false"), "id")
    assert set(changes.version_files(spark, store)) >= set(after)
    assert sorted(changes.read_version(spark, store).collect()) == sorted(expected)


def test_profiles(spark, sf0001):
    p = {r.table_name: r for r in profile.table_profile(spark, sf0001).collect()}
    assert set(p) == set(SOURCE_TABLES)
    assert p["work_order"].column_count == 11
    roll = {r.prefix: r for r in profile.schema_rollup(spark, sf0001).collect()}
    assert roll["sales"].table_count == 4
    assert roll["sales"].largest_tables[0] == "sales_order_detail"
    d = profile.table_description(spark, sf0001).orderBy("position").collect()
    assert d[0].column_name == "sales_order_id" and d[0].data_type == "bigint"
    assert profile.table_sample(spark, sf0001).count() == 5
