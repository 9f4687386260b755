"""Session-log jobs on made-up sessions, turns and change logs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from chainring.operators import sessions as S
from tests.helpers import make_root

UTC = dt.timezone.utc


def ev(doc, session, author, ts, parts=None, partial=None, delta=None, event_id=None):
    return {"doc_id": doc, "event_id": event_id or doc, "document_type": "adk_event",
            "session_id": session, "user_id": "u1", "app_name": "app", "author": author,
            "ts_epoch": ts, "partial": partial,
            "content": {"role": "model", "parts": parts or []},
            "actions": {"state_delta": [{"key": k, "value": v} for k, v in (delta or [])],
                        "transfer_to_agent": None},
            "ingested_at": dt.datetime.fromtimestamp(ts, UTC)}


def text(t):
    return {"text": t, "function_call": None, "function_response": None}


def call(name, i="c1", args="{}"):
    return {"text": None, "function_call": {"id": i, "name": name, "args_json": args},
            "function_response": None}


def turn(doc, session, tid, created, msg, answer="ok", viz=None):
    return {"doc_id": doc, "document_type": "conversation_turn", "session_id": session,
            "turn": {"turn_id": tid, "created_at": created, "execution_time": 1.0,
                     "user_message": msg, "agent_response": answer, "visualization_url": viz},
            "ingested_at": dt.datetime(2024, 1, 1, tzinfo=UTC)}


def test_events_steps_turns_and_state(spark):
    # A made-up conversation: one question, a transfer, a tool call and a final answer.
    log = [
        ev("d1", "s1", "user", 100.0, [text("top customers?")]),
        ev("d2", "s1", "root_agent", 101.0, [call("transfer_to_agent")], delta=[("a", "1")]),
        ev("d3", "s1", "sales_agent", 102.0, [call("execute_code", "c2")]),
        ev("d4", "s1", "sales_agent", 103.0, [text("thinking hard")], partial=True,
           delta=[("a", "9")]),
        ev("d5", "s1", "sales_agent", 104.5, [text("Top is "), text("Ana"),
                                              {"text": None, "function_call": None,
                                               "function_response": None}],
           delta=[("a", "2"), ("b", "x"), ("a", "3")]),
        # A later re-delivery of d5 that differs: the first delivery is kept.
        dict(ev("d5", "s1", "sales_agent", 104.5, [text("Top is "), text("Ana")]),
             ingested_at=dt.datetime.fromtimestamp(164.5, UTC)),
    ]
    root = make_root(spark, {"session_log": log})
    parsed = {r.doc_id: r for r in S.event_log_parse(spark, root).collect()}
    assert len(parsed) == 5 and parsed["d5"].part_count == 2
    steps = {(r.doc_id, r.part_index): r.step_type for r in S.step_classification(spark, root).collect()}
    assert steps[("d2", 0)] == "agent_switch" and steps[("d3", 0)] == "tool_call"
    assert steps[("d4", 0)] == "thinking" and steps[("d5", 0)] == "content"
    t = S.turn_assembly(spark, root).collect()[0]
    assert (t.turn_number, t.user_text, t.final_text, t.last_agent, t.event_count) == (
        1, "top customers?", "Top is Ana", "sales_agent", 5)
    assert t.elapsed_seconds == 4.5
    state = {r.state_key: r.state_value for r in S.session_state_fold(spark, root).collect()}
    assert state == {"a": "3", "b": "x"}
    seq = [r.event_id for r in S.session_events(spark, root, limit=2).orderBy("seq").collect()]
    assert seq == ["d3", "d5"]


def test_turn_rules(spark):
    # Made-up turns: twelve questions in one session and a blank one with a chart link.
    created = ["2024-01-01T00:00:%02dZ" % i for i in range(12)]
    turns = [turn(f"t{i}", "s1", f"k{i:02d}", created[i], "can you please show me top customers by revenue in 2013")
             for i in range(12)]
    # A later re-delivery of t0 that differs: the first delivery is kept.
    turns.append(dict(turn("t0", "s1", "k00", created[0], "duplicate delivery"),
                      ingested_at=dt.datetime(2024, 1, 2, tzinfo=UTC)))
    turns.append(turn("x1", "s2", "k1", "2024-01-01 00:00:00.5+00:00", "   ",
                      answer="See [chart](https://files.example.test/c.json) now.\n\n\n\nView the chart here: done",
                      viz="https://files.example.test/c.json"))
    root = make_root(spark, {"session_log": turns})
    recent = S.recent_turns(spark, root).filter("session_id = 's1'").orderBy("position").collect()
    assert [r.turn_id for r in recent] == [f"k{i:02d}" for i in range(2, 12)]
    titles = {r.session_id: r.title for r in S.session_titles(spark, root).collect()}
    assert titles == {"s1": "Top customers by revenue", "s2": "New Chat"}
    scrub = {r.session_id: r.cleaned_response for r in S.response_scrub(spark, root).collect()}
    assert scrub["s2"] == "See  now.\n\ndone"
    msgs = S.turn_messages(spark, root).filter("session_id = 's2'").collect()
    assert [m.role for m in msgs] == ["assistant"]


def test_sql_audit_examples(spark):
    root = make_root(spark, {})
    # Made-up generated code, including deliberately forbidden statements.
    calls = spark.createDataFrame(
        [("a", 'result = run_sql("SELECT inserted FROM t")'),
         ("b", "result = run_sql('select 1; drop table t')"),
         ("c", 'result = run_sql("SELECT REPLACE(x, 1, 2), xp_cmdshell(1) FROM t")'),
         ("d", 'print("no sql here")')], "call_id string, code string")
    got = {r.call_id: r.keywords for r in S.audit_statements(calls).collect()}
    assert got == {"a": [], "b": ["DROP"], "c": ["REPLACE", "XP_CMDSHELL"]}
    assert root


def change(seq, op, session, at, **fields):
    base = {"change_seq": seq, "op": op, "session_id": session,
            "changed_at": dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=seq)}
    base.update(fields)
    return base


# A made-up change log covering every folding rule.
CHANGES = [
    change(1, "update", "s1", 0, title="before create"),
    change(2, "create", "s1", 0, user_id=None, app_name="app", title="t1", status="active",
           is_shared=False, state=[{"key": "k", "value": "1"}]),
    change(3, "create", "s1", 0, user_id="late", title="second create"),
    change(4, "update", "s1", 0, title="t2"),
    change(5, "update", "ghost", 0, title="never created"),
    change(6, "create", "s2", 0, user_id="u2", app_name="app", title=None, status="active",
           is_shared=True),
    change(7, "delete", "s2", 0, status="deleted",
           deleted_at=dt.datetime(2024, 2, 1, tzinfo=UTC)),
    change(8, "update", "s1", 0, is_shared=True,
           state=[{"key": "plotly_json", "value": "{}"}, {"key": "keep", "value": "v"},
                  {"key": "csv_file_url_t1", "value": "u"}]),
]


def test_snapshot_rules_and_batch_law(spark):
    root = make_root(spark, {"session_changes": CHANGES})
    snap = {r.session_id: r for r in S.session_snapshot(spark, root).collect()}
    assert set(snap) == {"s1", "s2"}
    s1 = snap["s1"]
    assert (s1.user_id, s1.title, s1.status, s1.is_shared) == ("unknown", "t2", "active", True)
    assert snap["s2"].status == "deleted" and snap["s2"].deleted_at is not None
    changes = spark.read.parquet(f"{root}/session_changes.parquet")
    first = S.fold_changes(changes.filter("change_seq <= 4"))
    stepwise = S.fold_changes(changes.filter("change_seq > 4"), first).select(*S.SNAPSHOT_COLUMNS)
    whole = S.session_snapshot(spark, root)
    assert sorted(map(str, stepwise.collect())) == sorted(map(str, whole.collect()))
    pruned = {r.session_id: r.state for r in S.state_pruning(spark, root).collect()}
    assert [e.key for e in pruned["s1"]] == ["keep"] and pruned["s2"] is None
    listing = S.session_listing(spark, root).collect()
    assert [(r.session_id, r.title) for r in listing] == [("s1", "t2")]


def test_snapshot_upsert_resumes(spark, tmp_path):
    root = make_root(spark, {"session_changes": CHANGES})
    changes = spark.read.parquet(f"{root}/session_changes.parquet")
    store = str(tmp_path / "snapshots")
    S.upsert_snapshot(spark, changes.filter("change_seq <= 3"), store)
    path = S.upsert_snapshot(spark, changes, store)
    assert path.endswith("seq=8")
    got = spark.read.parquet(path).select(*S.SNAPSHOT_COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(
        map(str, S.session_snapshot(spark, root).collect()))
    assert S.upsert_snapshot(spark, changes, store) == path


def test_event_encoding_round_trip_and_tables(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/session_log.parquet")
    events = S.parse_events(log)
    back = S.decode_events(S.encode_events(events), events.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, events.collect()))
    paths = S.write_event_tables(spark, log, str(tmp_path / "out"))
    written = spark.read.parquet(paths["events"])
    assert written.count() == events.count()
    turns = spark.read.parquet(paths["turns"])
    assert turns.count() == log.filter("document_type = 'conversation_turn'").select(
        "doc_id").distinct().count()
    bad = spark.read.parquet(paths["quarantine"])
    assert bad.filter("reason IS NULL").count() == 0


def test_two_level_turn_numbers_equal_a_running_count(spark, sf0001):
    from pyspark.sql import Window

    events = S.events_with_parts(spark.read.parquet(f"{sf0001}/session_log.parquet"))
    w = Window.partitionBy("session_id").orderBy("event_time", "event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    plain = events.withColumn("turn_number", F.sum((F.col("author") == "user").cast("int")).over(w))
    got = S.number_turns(events).select("doc_id", "turn_number").collect()
    want = plain.select("doc_id", "turn_number").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    hours = events.select("session_id", F.date_trunc("hour", "event_time").alias("h")).distinct()
    assert hours.count() > events.select("session_id").distinct().count()


def response(name, i, body="{}"):
    return {"text": None, "function_call": None,
            "function_response": {"id": i, "name": name, "response_json": body}}


def test_tool_calls_are_answered_by_the_next_response(spark):
    # Made-up calls: c1 answered twice, then asked again; c2 answered only before it was asked.
    log = [ev("a", "s", "sales", 10.0, [call("run", "c1"), call("transfer_to_agent", "c9")]),
           ev("b", "s", "sales", 12.0, [response("run", "c1"), response("run", "c2")]),
           ev("c", "s", "sales", 15.0, [response("run", "c1"), call("run", "c2")]),
           ev("d", "s", "sales", 15.0, [call("run", "c1")]),
           ev("e", "s", "sales", 16.0, [call("run", None), response("run", None)]),
           ev("f", "other", "sales", 17.0, [response("run", "c2"), call(None, "c3")]),
           ev("g", "s", "sales", 18.0, [call("run", "c4")], partial=True)]
    rows = {r.tool_name: tuple(r)[2:] for r in S.tool_call_latency(
        spark, make_root(spark, {"session_log": log + log[:3]})).collect()}
    assert rows == {"run": (4, 2, 1.0, 2.0, 2.0), None: (1, 0, None, None, None)}


def test_streamed_steps_lose_links_but_keep_white_space(spark):
    # Made-up answers with links to the file host.
    texts = ["Done.\n\n\n\nView the detailed chart here: [c](https://files.example.test/x) ",
             "https://files.example.test/a next", "view my chart\nhere: [k](https://elsewhere.test/)",
             "View the Chart here: "]
    root = make_root(spark, {"session_log": [
        ev(str(i), "s", "sales", 1.0 + i, [text(t)]) for i, t in enumerate(texts)]})
    cleaned = {r.doc_id: r.cleaned_text for r in S.streamed_step_scrub(spark, root).collect()}
    assert cleaned == {"0": "Done.\n\n\n\n", "1": " next", "2": texts[2], "3": ""}


def test_event_documents_read_back_equal(spark):
    # Made-up events with JSON, broken JSON, repeated and missing state keys.
    log = [ev("a", "s", "sales", 1700000000.123457, [
               text("Zoë \"x\"\n"), call("run", "c", '{"b": [1, 2.50, null], "a": {"k": "v"}}'),
               call("run", "d", "not json {"), response("run", "c", '"plain"'), response("run", "d", None)],
              delta=[("k", "1"), (None, "lost"), ("j", None), ("k", "2")]),
           ev("b", "s", "user", 5.0)]
    rows = {r.doc_id: r for r in S.session_event_encoding(spark, make_root(spark, {"session_log": log})).collect()}
    assert rows["a"].round_trip and rows["b"].round_trip
    assert rows["a"].texts == ["Zoë \"x\"\n"] and rows["a"].call_names == ["run", "run"]
    assert rows["a"].state_keys == ["j", "k"] and rows["b"].state_keys == []
    document = json.loads(rows["a"].document)
    assert document["timestamp"] == 1700000000.123457
    assert document["actions"]["state_delta"] == {"k": "2", "j": None}
    parts = document["content"]["parts"]
    assert parts[1]["function_call"]["args"] == {"a": {"k": "v"}, "b": [1, 2.5, None]}
    assert parts[2]["function_call"]["args"] == "not json {" and parts[3]["function_response"]["response"] == "plain"
