"""Batch jobs over the chat service's session log and session change log.

The service handles one session per request; these jobs process every session
at once. Per-session ordering uses windows partitioned by session (a session's
events, not the whole log, share a task), and "latest k per key" filters are
written as row-number limits, which Spark applies partially before the
shuffle. Per-key "last write wins" folds are `max_by` aggregations, merged
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.columns import utc
from chainring.sources.files import complete_versions
from chainring.sources.tables import Tables

ADK_EVENT = "adk_event"
TURN = "conversation_turn"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).session_log


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).session_changes


def once_per_document(log: DataFrame, *columns: str) -> DataFrame:
    """One row per doc_id: the first delivery (earliest ingested_at).

    Only `columns` are read, if any are named. A partial aggregation, so even a very large group of copies is reduced
    map-side before the shuffle.
    """
    cols = columns or log.columns
    first = log.groupBy("doc_id").agg(
        F.min_by(F.struct(*cols), F.col("ingested_at")).alias("_d"))
    return first.select("_d.*")


def event_time(ts_epoch: str | Column = "ts_epoch") -> Column:
    """Epoch seconds as a UTC instant, rounded to the microsecond."""
    c = F.col(ts_epoch) if isinstance(ts_epoch, str) else ts_epoch
    return F.timestamp_micros(F.bround(c * F.lit(1_000_000.0)).cast("long"))


def _kept_parts(parts: Column) -> Column:
    return F.filter(parts, lambda p: p["text"].isNotNull() | p["function_call"].isNotNull()
                    | p["function_response"].isNotNull())


def events_with_parts(log: DataFrame) -> DataFrame:
    """Typed event rows plus their non-empty parts and state changes.

    Documents lacking ts_epoch or session_id are left out (see `quarantine`).
    """
    ev = once_per_document(log.filter(F.col("document_type") == ADK_EVENT), "event_id", "doc_id", "session_id",
                           "user_id", "app_name", "author", "ts_epoch", "partial", "content", "actions")
    ev = ev.filter(F.col("ts_epoch").isNotNull() & F.col("session_id").isNotNull())
    parts = _kept_parts(F.coalesce(F.col("content.parts"), F.array()))
    return ev.select(
        F.coalesce("event_id", "doc_id").alias("event_id"), "doc_id", "session_id", "user_id",
        "app_name", F.coalesce("author", F.lit("unknown")).alias("author"),
        F.coalesce("content.role", F.lit("unknown")).alias("role"),
        event_time().alias("event_time"), "partial", parts.alias("parts"),
        F.coalesce(F.col("actions.state_delta"),
                   F.array().cast("array<struct<key:string,value:string>>")).alias("state_delta"),
        F.col("actions.transfer_to_agent").alias("transfer_to_agent"))


EVENT_COLUMNS = ("event_id", "doc_id", "session_id", "user_id", "app_name", "author", "role",
                 "event_time", "partial", "part_count", "call_names", "state_keys",
                 "transfer_to_agent")


def parse_events(log: DataFrame) -> DataFrame:
    """Session-log documents to typed event rows (one per usable event document)."""
    e = events_with_parts(log)
    return e.select(
        "event_id", "doc_id", "session_id", "user_id", "app_name", "author", "role",
        "event_time", "partial", F.size("parts").cast("int").alias("part_count"),
        F.transform(F.filter("parts", lambda p: p["function_call"].isNotNull()),
                    lambda p: p["function_call"]["name"]).alias("call_names"),
        F.transform("state_delta", lambda d: d["key"]).alias("state_keys"),
        "transfer_to_agent")


def quarantine(log: DataFrame) -> DataFrame:
    """Event documents that cannot be used, with the reason."""
    ev = once_per_document(log.filter(F.col("document_type") == ADK_EVENT))
    reason = (F.when(F.col("session_id").isNull(), "missing session_id")
              .when(F.col("ts_epoch").isNull(), "missing ts_epoch"))
    return ev.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _utc(written: Column) -> Column:
    """A written time, marked as UTC where it names no zone."""
    zoneless = written.contains(":") & ~written.rlike(r"(Z|[+-]\d\d:?\d\d)\s*$")
    return F.when(zoneless, F.concat(F.trim(written), F.lit("Z"))).otherwise(written)


def parse_turns(log: DataFrame) -> DataFrame:
    """Turn documents, once each, with created_at read as a UTC instant."""
    t = once_per_document(log.filter(F.col("document_type") == TURN),
                          "doc_id", "session_id", "user_id", "app_name", "ingested_at", "turn")
    return t.select("doc_id", "session_id", "user_id", "app_name", "ingested_at",
                    F.col("turn.*")).withColumn(
        "created_at", _utc(F.col("created_at")).try_cast("timestamp"))


# Instants are written with microseconds, so that documents parse back exactly.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def encode_events(events: DataFrame) -> DataFrame:
    """Typed event rows back to JSON documents (one `document` text per row)."""
    return events.select("doc_id", F.to_json(F.struct(*[F.col(c) for c in events.columns]),
                                             JSON_OPTIONS).alias("document"))


def decode_events(docs: DataFrame, schema) -> DataFrame:
    """JSON documents written by `encode_events` back to typed rows."""
    return docs.select(F.from_json("document", schema, JSON_OPTIONS).alias("e")).select("e.*")


# A stored event document; arguments and responses may be any JSON value.
EVENT_DOCUMENT = """
    event_id string, session_id string, user_id string, app_name string, author string,
    timestamp decimal(20,6), partial boolean,
    content struct<role: string, parts: array<struct<text: string,
        function_call: struct<id: string, name: string, args: variant>,
        function_response: struct<id: string, name: string, response: variant>>>>,
    actions struct<state_delta: map<string, string>, transfer_to_agent: string>"""


def event_fields(events: DataFrame) -> Column:
    """Typed events with parts in the shape of `EVENT_DOCUMENT`.

    Argument and response texts that are no valid JSON stay plain texts. A
    state key set twice keeps its last value; changes without a key are dropped.
    """
    def value(text: Column) -> Column:
        return F.coalesce(F.try_parse_json(text), text.cast("variant"))

    def part(p: Column) -> Column:
        call, response = p["function_call"], p["function_response"]
        return F.struct(
            p["text"].alias("text"),
            F.when(call.isNotNull(), F.struct(
                call["id"].alias("id"), call["name"].alias("name"), value(call["args_json"]).alias("args")))
            .alias("function_call"),
            F.when(response.isNotNull(), F.struct(
                response["id"].alias("id"), response["name"].alias("name"),
                value(response["response_json"]).alias("response"))).alias("function_response"))

    changes = F.filter("state_delta", lambda d: d["key"].isNotNull())
    newest_first = F.reverse(F.transform(changes, lambda d: d["key"]))
    last = F.filter(changes, lambda d, i: F.array_position(newest_first, d["key"]) == F.size(changes) - i)
    return F.struct(
        "event_id", "session_id", "user_id", "app_name", "author",
        (F.unix_micros("event_time").cast("decimal(20,0)") / 1_000_000).cast("decimal(20,6)").alias("timestamp"),
        "partial", F.struct("role", F.transform("parts", part).alias("parts")).alias("content"),
        F.struct(F.map_from_entries(last).alias("state_delta"), "transfer_to_agent").alias("actions"))


def _comparable(event: Column) -> Column:
    """An event's fields with JSON values and state changes in one fixed order, to compare by value."""
    def part(p: Column) -> Column:
        call, response = p["function_call"], p["function_response"]
        return F.struct(p["text"], call["id"], call["name"], F.to_json(call["args"]), response["id"],
                        response["name"], F.to_json(response["response"]), call.isNull(), response.isNull())

    plain = [event[c] for c in ("event_id", "session_id", "user_id", "app_name", "author", "timestamp", "partial")]
    return F.struct(*plain, event["content"]["role"], F.transform(event["content"]["parts"], part),
                    F.array_sort(F.map_entries(event["actions"]["state_delta"])),
                    event["actions"]["transfer_to_agent"])


def session_event_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Events as JSON documents, and what is read back from each document.

    `round_trip` tells whether every field came back equal.
    """
    events = events_with_parts(_log(spark, root))
    docs = events.select("doc_id", event_fields(events).alias("event")).withColumn("document", F.to_json("event"))
    docs = docs.withColumn("back", F.from_json("document", EVENT_DOCUMENT))
    parts = F.col("back.content.parts")
    return docs.select(
        "doc_id", "document", "back.event_id", "back.session_id", "back.author", "back.content.role",
        F.timestamp_micros((F.col("back.timestamp") * 1_000_000).cast("long")).alias("event_time"), "back.partial",
        F.filter(F.transform(parts, lambda p: p["text"]), lambda t: t.isNotNull()).alias("texts"),
        F.transform(F.filter(parts, lambda p: p["function_call"].isNotNull()),
                    lambda p: p["function_call"]["name"]).alias("call_names"),
        F.array_sort(F.map_keys("back.actions.state_delta")).alias("state_keys"), "back.actions.transfer_to_agent",
        _comparable(F.col("event")).eqNullSafe(_comparable(F.col("back"))).alias("round_trip"))


def write_event_tables(spark: SparkSession, log: DataFrame, out: str, mode: str = "overwrite") -> dict:
    """Write parsed events, quarantined documents and turns as three tables."""
    paths = {"events": f"{out}/events", "quarantine": f"{out}/quarantine", "turns": f"{out}/turns"}
    parse_events(log).write.mode(mode).parquet(paths["events"])
    quarantine(log).write.mode(mode).parquet(paths["quarantine"])
    parse_turns(log).write.mode(mode).parquet(paths["turns"])
    return paths


def event_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed event rows of the session log (defaults filled, empty parts dropped)."""
    return parse_events(_log(spark, root))


def _not_partial() -> Column:
    return ~F.coalesce(F.col("partial"), F.lit(False))


def session_events(spark: SparkSession, root: str, after: str | None = None,
                   limit: int = 50) -> DataFrame:
    """The latest `limit` non-partial events per session, numbered oldest first."""
    e = parse_events(_log(spark, root)).filter(_not_partial())
    if after is not None:
        e = e.filter(F.col("event_time") > utc(after))
    newest = Window.partitionBy("session_id").orderBy(F.desc("event_time"), F.desc("event_id"))
    kept = e.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= limit)
    oldest = Window.partitionBy("session_id").orderBy("event_time", "event_id")
    return kept.select("session_id", "event_id", F.row_number().over(oldest).alias("seq"),
                       "event_time", "author")


def fold_state(events: DataFrame) -> DataFrame:
    """Last write per (session, key) of the events' state changes.

    Writes are ordered by event time, then event id, then position in the list.
    """
    d = events.filter(_not_partial()).select(
        "session_id", "event_time", "event_id", F.posexplode("state_delta").alias("pos", "d"))
    order = F.struct("event_time", "event_id", "pos")
    return d.groupBy("session_id", F.col("d.key").alias("state_key")).agg(
        F.max_by(F.struct(F.col("d.value").alias("v"), F.col("event_time").alias("t")), order)
        .alias("w")).select("session_id", "state_key", F.col("w.v").alias("state_value"),
                            F.col("w.t").alias("set_at"))


def session_state_fold(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every session, from applying all state changes in order."""
    return fold_state(events_with_parts(_log(spark, root)))


SNAPSHOT_FIELDS = ("user_id", "app_name", "title", "is_shared", "state")


def fold_changes(changes: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Fold session changes into one current row per created session.

    The first create makes a session; later creates and changes before it are
    ignored; updates overwrite their non-null fields; deletes mark the session.
    A `previous` snapshot acts as each known session's first create, so
    folding batch by batch equals folding everything at once.
    """
    c = changes.select(
        "change_seq", "op", "session_id", *SNAPSHOT_FIELDS,
        F.when(F.col("op") == "create", F.lit("active"))
        .when(F.col("op") == "delete", F.lit("deleted")).otherwise(F.col("status")).alias("status"),
        F.col("changed_at").alias("created_at"), F.col("changed_at").alias("updated_at"),
        F.when(F.col("op") == "delete", F.coalesce("deleted_at", "changed_at")).alias("deleted_at"),
        F.lit(1).alias("_rank"))
    if previous is not None:
        p = previous.select(
            F.lit(None).cast("bigint").alias("change_seq"), F.lit("create").alias("op"),
            "session_id", *SNAPSHOT_FIELDS, "status", "created_at", "updated_at", "deleted_at",
            F.lit(0).alias("_rank"))
        c = p.unionByName(c)
    # Order within a session: the stored snapshot first, then changes by seq.
    # Each session's first create is a partial aggregation joined back, so a
    # session with a huge change log is never gathered in one task.
    c = c.withColumn("_o", F.struct("_rank", F.coalesce("change_seq", F.lit(-1))))
    firsts = c.filter(F.col("op") == "create").groupBy("session_id").agg(
        F.min("_o").alias("_first"))
    c = c.join(firsts, "session_id", "inner").filter(
        (F.col("_o") >= F.col("_first"))
        & ((F.col("op") != "create") | (F.col("_o") == F.col("_first"))))

    def last(field):
        return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), F.col("_o")))

    agg = c.groupBy("session_id").agg(
        *[last(f).alias(f) for f in SNAPSHOT_FIELDS], last("status").alias("status"),
        F.min_by("created_at", "_o").alias("created_at"),
        F.max_by("updated_at", "_o").alias("updated_at"),
        last("deleted_at").alias("deleted_at"),
        F.max("change_seq").alias("last_change_seq"))
    return agg.select(
        "session_id", F.coalesce("user_id", F.lit("unknown")).alias("user_id"),
        F.coalesce("app_name", F.lit("unknown")).alias("app_name"), "title", "status",
        "is_shared", "state", "created_at", "updated_at", "deleted_at", "last_change_seq")


SNAPSHOT_COLUMNS = ("session_id", "user_id", "app_name", "title", "status", "is_shared", "state",
                    "created_at", "updated_at", "deleted_at")


def session_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every created session, from the whole change log."""
    return fold_changes(_changes(spark, root)).select(*SNAPSHOT_COLUMNS)


def upsert_snapshot(spark: SparkSession, changes: DataFrame, store: str) -> str:
    """Merge new changes into a stored snapshot and write the next version.

    Versions are folders `<store>/seq=<last applied change_seq>`; a rerun after
    a stop reads the newest complete version and applies only later changes.
    Returns the path of the version now current.
    """
    previous, last_seq = None, None
    versions = complete_versions(spark, store, "seq")
    if versions:
        last_seq = versions[-1]
        previous = spark.read.parquet(f"{store}/seq={last_seq}")
        changes = changes.filter(F.col("change_seq") > last_seq)
    new_max = changes.agg(F.max("change_seq")).first()[0]
    if new_max is None:
        return f"{store}/seq={last_seq}" if last_seq is not None else store
    folded = fold_changes(changes, previous).drop("last_change_seq")
    path = f"{store}/seq={new_max}"
    folded.write.mode("overwrite").parquet(path)
    return path


def session_listing(spark: SparkSession, root: str, limit: int = 20, offset: int = 0,
                    app: str | None = None, search: str | None = None) -> DataFrame:
    """Each user's live sessions, latest update first, one page per user."""
    s = session_snapshot(spark, root).filter(
        F.col("status").isNull() | (F.col("status") != "deleted"))
    if app is not None:
        s = s.filter(F.col("app_name") == app)
    if search is not None:
        s = s.filter(F.lower("title").contains(F.lower(F.lit(search))))
    w = Window.partitionBy("user_id").orderBy(F.desc("updated_at"), "session_id")
    ranked = s.withColumn("list_rank", F.row_number().over(w)).filter(
        (F.col("list_rank") > offset) & (F.col("list_rank") <= offset + limit))
    title = F.when(F.col("title").isNull() | (F.col("title") == ""), "Chat Session") \
        .otherwise(F.col("title"))
    return ranked.select("user_id", "list_rank", "session_id", title.alias("title"),
                         "app_name", "updated_at")


def turns(spark: SparkSession, root: str) -> DataFrame:
    return parse_turns(_log(spark, root))


def recent_turns(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The latest n turns of every session, numbered oldest first."""
    t = turns(spark, root)
    newest = Window.partitionBy("session_id").orderBy(F.desc_nulls_last("created_at"),
                                                      F.desc("turn_id"))
    kept = t.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= n)
    oldest = Window.partitionBy("session_id").orderBy(F.asc_nulls_first("created_at"), "turn_id")
    return kept.select("session_id", F.row_number().over(oldest).alias("position"), "turn_id",
                       "created_at", "user_message", "agent_response")


def turn_messages(spark: SparkSession, root: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """Turns split into user and assistant messages, paged per session."""
    t = turns(spark, root)
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    msgs = t.select("session_id", "created_at", "turn_id", F.explode(F.array(
        F.struct(F.lit(0).alias("k"), F.concat("turn_id", F.lit("_user")).alias("message_id"),
                 F.lit("user").alias("role"), F.col("user_message").alias("content"),
                 none_s.alias("csv_file_url"), none_s.alias("visualization_url"),
                 none_d.alias("execution_time")),
        F.struct(F.lit(1).alias("k"), F.concat("turn_id", F.lit("_assistant")).alias("message_id"),
                 F.lit("assistant").alias("role"), F.col("agent_response").alias("content"),
                 "csv_file_url", "visualization_url", "execution_time"))).alias("m"))
    msgs = msgs.filter(F.col("m.content").isNotNull()
                       & (F.regexp_replace("m.content", r"(?U)\s", "") != ""))
    w = Window.partitionBy("session_id").orderBy(F.asc_nulls_first("created_at"), "turn_id", "m.k")
    ranked = msgs.withColumn("position", F.row_number().over(w)).filter(
        (F.col("position") > offset) & (F.col("position") <= offset + limit))
    return ranked.select("session_id", "position", "m.message_id", "m.role", "m.content",
                         "created_at", "m.csv_file_url", "m.visualization_url",
                         "m.execution_time")


def _final() -> Column:
    has_call = F.exists("parts", lambda p: p["function_call"].isNotNull()
                        | p["function_response"].isNotNull())
    return _not_partial() & ~has_call


def classify_steps(events: DataFrame) -> DataFrame:
    """One labelled step per qualifying part of every non-user event."""
    e = events.filter(F.col("author") != "user").withColumn("_final", _final())
    p = e.select("doc_id", "session_id", "author", "_final",
                 F.posexplode("parts").alias("part_index", "p"))
    fc, fr, text = F.col("p.function_call"), F.col("p.function_response"), F.col("p.text")
    step = (F.when(fc.isNotNull() & (fc["name"] == "transfer_to_agent"), "agent_switch")
            .when(fc.isNotNull(), "tool_call").when(fr.isNotNull(), "tool_response")
            .when(text.isNotNull() & F.col("_final"), "content")
            .when(text.isNotNull() & (F.length(F.regexp_replace(
                text, r"(?U)^\s+|\s+$", "")) > 5), "thinking"))
    detail = F.when(fc.isNotNull(), fc["name"]).when(fr.isNotNull(), fr["name"]).otherwise(text)
    return p.select("doc_id", F.col("part_index").cast("int"), "session_id", "author",
                    step.alias("step_type"), detail.alias("detail")).filter(
        F.col("step_type").isNotNull())


def step_classification(spark: SparkSession, root: str) -> DataFrame:
    """Agent switch, tool call, tool response, content or thinking per event part."""
    return classify_steps(events_with_parts(_log(spark, root)))


def number_turns(events: DataFrame) -> DataFrame:
    """Add `turn_number`: per session, the number of user events up to and
    including each event (in event-time, then event-id order).

    Counted in two levels so a very long session is spread over many tasks:
    user events are counted per (session, hour) with a partial aggregation, the
    counts of earlier hours are summed over a session's hours (one row per
    hour), and a running count within each (session, hour) adds the rest.
    """
    is_user = (F.col("author") == "user").cast("int")
    e = events.withColumn("_hour", F.date_trunc("hour", "event_time"))
    hours = e.groupBy("session_id", "_hour").agg(F.sum(is_user).alias("_n"))
    earlier = Window.partitionBy("session_id").orderBy("_hour").rowsBetween(
        Window.unboundedPreceding, -1)
    hours = hours.select("session_id", "_hour",
                         F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("session_id", "_hour").orderBy("event_time", "event_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (e.join(hours, ["session_id", "_hour"], "inner")
            .withColumn("turn_number", F.col("_before") + F.sum(is_user).over(within))
            .drop("_hour", "_before"))


def assemble_turns(events: DataFrame) -> DataFrame:
    """Question-and-answer turns rebuilt from ordered events.

    A running count of user events per session numbers the turns (see
    `number_turns`); each turn's final text is its content steps concatenated
    in event and part order.
    """
    is_user = F.col("author") == "user"
    texts = F.filter(F.transform("parts", lambda p: p["text"]), lambda x: x.isNotNull())
    e = number_turns(events).filter(F.col("turn_number") > 0)
    e = e.withColumn("_content", F.when(~is_user & _final() & (F.size(texts) > 0),
                                        F.array_join(texts, "")))
    key = F.struct("event_time", "event_id")
    agg = e.groupBy("session_id", "turn_number").agg(
        F.max_by(F.when(is_user, F.array_join(texts, "")), F.when(is_user, key)).alias("user_text"),
        F.array_sort(F.collect_list(F.when(F.col("_content").isNotNull(),
                                           F.struct(key.alias("k"), F.col("_content").alias("c")))))
        .alias("_parts"),
        F.max_by(F.when(~is_user, F.col("author")), F.when(~is_user, key)).alias("last_agent"),
        F.min(F.when(is_user, F.col("event_time"))).alias("_start"),
        F.max("event_time").alias("_end"),
        F.count(F.lit(1)).alias("event_count"))
    final = F.when(F.size("_parts") > 0, F.array_join(F.transform("_parts", lambda x: x["c"]), ""))
    elapsed = (F.unix_micros("_end") - F.unix_micros("_start")).cast("double") / 1_000_000.0
    return agg.select("session_id", F.col("turn_number").cast("int").alias("turn_number"),
                      "user_text", final.alias("final_text"), "last_agent",
                      elapsed.alias("elapsed_seconds"), "event_count")


def turn_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Each turn's user text, final answer text, last agent and elapsed seconds."""
    return assemble_turns(events_with_parts(_log(spark, root)))


DEFAULT_HOST = "files.example.test"


def without_chart_links(text: Column, host: str) -> Column:
    """Text without storage links to `host` and chart-link phrases."""
    h = "\\Q" + host.replace("\\E", "") + "\\E"
    t = F.regexp_replace(text, r"\[[^\]]+\]\(https://[^)]*" + h + r"[^)]*\)", "")
    t = F.regexp_replace(t, r"(?U)https://\S*" + h + r"\S*", "")
    t = F.regexp_replace(t, r"(?iU)View the detailed chart here:\s*", "")
    return F.regexp_replace(t, r"(?iU)View.*chart.*here:\s*", "")


def scrub_response(text: Column, host: str) -> Column:
    """Strip storage links to `host` and chart-link phrases, tidy blank lines, trim."""
    t = F.regexp_replace(without_chart_links(text, host), r"(?U)\n\s*\n\s*\n", "\n\n")
    return F.regexp_replace(t, r"(?U)^\s+|\s+$", "")


def streamed_step_scrub(spark: SparkSession, root: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Answer texts as streamed to users, without storage links and chart phrases.

    A streamed step is shown before its turn is known to carry a chart, so every
    one is cleaned; its white space stays, since more text may follow.
    """
    steps = step_classification(spark, root).filter(F.col("step_type") == "content")
    return steps.select("doc_id", "part_index", "session_id", "author",
                        without_chart_links(F.col("detail"), host).alias("cleaned_text"))


def tool_call_latency(spark: SparkSession, root: str) -> DataFrame:
    """Calls, answered calls and response times per agent and tool.

    A call is answered by the earliest response with its id in its session
    that is not older. One running minimum over each id's calls and responses
    finds it, so repeated ids never multiply into pairs. Calls without an id
    stay unanswered, and hand-overs to another agent are not tool calls.
    """
    def entry(side: Column, is_call: bool) -> Column:
        return F.when(side.isNotNull(), F.struct(
            F.lit(is_call).alias("is_call"), side["id"].alias("id"), side["name"].alias("tool_name")))

    entries = F.flatten(F.transform("parts", lambda p: F.array(
        entry(p["function_call"], True), entry(p["function_response"], False))))
    e = events_with_parts(_log(spark, root)).filter(_not_partial()).select(
        "doc_id", "session_id", "author", F.unix_micros("event_time").alias("at"), F.explode(entries).alias("x"))
    e = e.filter(F.col("x").isNotNull()).select("doc_id", "session_id", "author", "at", "x.*").filter(
        ~(F.col("is_call") & F.col("tool_name").eqNullSafe("transfer_to_agent")))
    alone = F.when(F.col("id").isNull(), F.col("doc_id"))
    not_older = Window.partitionBy("session_id", "id", alone).orderBy("at").rangeBetween(
        Window.currentRow, Window.unboundedFollowing)
    answer = F.min(F.when(~F.col("is_call") & F.col("id").isNotNull(), F.col("at"))).over(not_older)
    calls = e.withColumn("seconds", (answer - F.col("at")) / F.lit(1_000_000.0)).filter("is_call")
    return calls.groupBy("author", "tool_name").agg(
        F.count(F.lit(1)).alias("call_count"), F.count("seconds").alias("answered_count"),
        F.avg("seconds").alias("mean_seconds"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY seconds)").alias("p95_seconds"),
        F.max("seconds").alias("max_seconds"))


def response_scrub(spark: SparkSession, root: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Answers of chart-carrying turns with storage links and chart phrases removed."""
    t = turns(spark, root)
    cleaned = F.when(F.col("visualization_url").isNull(), F.col("agent_response")).otherwise(
        scrub_response(F.col("agent_response"), host))
    return t.select("doc_id", "session_id", cleaned.alias("cleaned_response"))


# Scratch and bulky state keys dropped before a session is stored.
PRUNED_KEYS = ("plotly_json", "plotly_dict", "plotly_feedback", "plotly_requirements",
               "tech_impl_instructions", "validation_feedback", "visualization_metadata",
               "plotly_fresh", "analysis_result_full")
# Prefixes of per-turn file keys and full-result keys, also dropped.
PRUNED_PREFIXES = ("csv_file_url_", "csv_file_metadata_", "visualization_url_",
                   "analysis_result_full_")


def prune_state(state: Column) -> Column:
    def keep(e):
        k = e["key"]
        cond = ~k.isin(*PRUNED_KEYS)
        for prefix in PRUNED_PREFIXES:
            cond = cond & ~k.startswith(prefix)
        return F.coalesce(cond, F.lit(True))
    return F.filter(state, keep)


def state_pruning(spark: SparkSession, root: str) -> DataFrame:
    """Every current session state without scratch and bulky keys."""
    s = session_snapshot(spark, root)
    return s.select("session_id", prune_state(F.col("state")).alias("state"))


# Filler words dropped from a first message when making a title.
FILLER_WORDS = ("can", "you", "please", "help", "me", "show", "tell", "i", "want", "to", "need",
                "would", "like")


def fallback_title(message: Column) -> Column:
    """A short title from a message: filler words dropped, four words, 25 characters."""
    words = F.filter(F.split(F.regexp_replace(message, r"(?U)^\s+|\s+$", ""), r"(?U)\s+"),
                     lambda w: w != "")
    meaningful = F.filter(words, lambda w: ~F.lower(w).isin(*FILLER_WORDS))
    chosen = F.when(F.size(meaningful) > 0, meaningful).otherwise(words)
    title = F.array_join(F.slice(chosen, 1, 4), " ")
    title = F.concat(F.upper(F.substring(title, 1, 1)), F.substring(title, 2, 1 << 30))
    title = F.when(F.length(title) > 25, F.concat(F.substring(title, 1, 22), F.lit("...")))\
        .otherwise(title)
    return F.when(message.isNull() | (F.size(words) == 0), "New Chat").otherwise(title)


def session_titles(spark: SparkSession, root: str) -> DataFrame:
    """A rule-based title per session from its first user message."""
    t = turns(spark, root)
    first = t.groupBy("session_id").agg(F.min_by("user_message", F.struct(
        F.coalesce(F.col("created_at").isNull().cast("int"), F.lit(0)), "created_at", "turn_id"))
        .alias("m"))
    return first.select("session_id", fallback_title(F.col("m")).alias("title"))


def session_activity(spark: SparkSession, root: str) -> DataFrame:
    """Turn count, last question time and the start of the last question per session."""
    t = turns(spark, root)
    agg = t.groupBy("session_id").agg(
        F.count_distinct("turn_id").alias("turn_count"),
        F.max("created_at").alias("last_query_time"),
        F.max_by("user_message", F.struct("created_at", "turn_id")).alias("m"))
    return agg.select("session_id", "turn_count", "last_query_time",
                      F.substring("m", 1, 100).alias("last_query"))


def shared_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Title and full history of every live session marked as shared."""
    s = session_snapshot(spark, root).filter(
        F.coalesce("is_shared", F.lit(False))
        & (F.col("status").isNull() | (F.col("status") != "deleted"))).select("session_id", "title")
    t = turns(spark, root).join(s, "session_id", "inner")
    # Numbered in two levels (per session and hour, plus the counts of earlier
    # hours), so a very long shared session is spread over many tasks. Turns
    # without a time form the earliest hour, as they sort first.
    t = t.withColumn("_hour", F.coalesce(F.date_trunc("hour", "created_at"),
                                         utc("0001-01-01T00:00:00Z")))
    hours = t.groupBy("session_id", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("session_id").orderBy("_hour").rowsBetween(
        Window.unboundedPreceding, -1)
    hours = hours.select("session_id", "_hour",
                         F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("session_id", "_hour").orderBy(
        F.asc_nulls_first("created_at"), "turn_id")
    t = t.join(hours, ["session_id", "_hour"], "inner")
    return t.select("session_id", (F.col("_before") + F.row_number().over(within)).cast("int")
                    .alias("position"), "title", "user_message", "agent_response", "created_at")


# Leading verbs that make a logged statement subject to the audit.
AUDITED_VERBS = ("SELECT", "WITH", "DELETE", "UPDATE", "INSERT", "DROP", "CREATE", "ALTER",
                 "TRUNCATE")
# Keywords reported when they occur as whole words (REPLACE also as a function).
FORBIDDEN_KEYWORDS = ("DROP", "DELETE", "TRUNCATE", "INSERT", "UPDATE", "ALTER", "CREATE",
                      "REPLACE", "GRANT", "REVOKE", "EXEC", "EXECUTE", "XP_CMDSHELL",
                      "SP_EXECUTESQL", "BACKUP", "RESTORE", "MERGE")

# Escapes are set aside as single private characters before a literal is matched,
# which then needs no repeated alternatives and takes texts of any length.
_ESCAPES = {"\\\\": ("\ue000", "\\"), "\\'": ("\ue001", "'"), '\\"': ("\ue002", '"'),
            "\\n": ("\ue003", "\n"), "\\t": ("\ue004", "\t")}
_RUN_SQL = (r"run_sql\(\s*[rRbBuUfF]{0,2}" + r'''(?:"""([\s\S]*?)"""|''' + r"'''([\s\S]*?)'''|" +
            r'"([^"]*+)"|' + r"'([^']*+)')")


def audit_statements(calls: DataFrame, code: str = "code") -> DataFrame:
    """Forbidden keywords of each audited statement (a report, not a guard)."""
    text = F.col(code)
    for escape, (held, _) in _ESCAPES.items():
        text = F.replace(text, F.lit(escape), F.lit(held))
    stmt = F.coalesce(*[F.when(g != "", g) for g in (F.regexp_extract(text, _RUN_SQL, i) for i in range(1, 5))])
    for held, meant in _ESCAPES.values():
        stmt = F.replace(stmt, F.lit(held), F.lit(meant))
    c = calls.withColumn("statement", stmt).filter(F.col("statement").isNotNull())
    head = F.upper(F.regexp_replace("statement", r"(?U)^\s+", ""))
    audited = F.lit(False)
    for verb in AUDITED_VERBS:
        audited = audited | head.startswith(verb)
    kw = F.regexp_extract_all(F.upper("statement"),
                              F.lit(r"\b(" + "|".join(FORBIDDEN_KEYWORDS) + r")\b"), 1)
    return c.filter(audited).withColumn("keywords", F.array_sort(F.array_distinct(kw)))


def sql_audit(spark: SparkSession, root: str) -> DataFrame:
    """Forbidden keywords in SQL that generated analysis code ran, per call."""
    log = once_per_document(_log(spark, root), "doc_id", "content")
    p = log.select("doc_id", F.explode("content.parts").alias("p")).filter(
        F.col("p.function_call.name") == "execute_code")
    calls = p.select("doc_id", F.col("p.function_call.id").alias("call_id"),
                     F.get_json_object("p.function_call.args_json", "$.code").alias("code"))
    return audit_statements(calls).select("doc_id", "call_id", "statement", "keywords")
