-- Last write per session and key over non-partial events, by time, id and position.
WITH e AS (
  SELECT session_id, COALESCE(event_id, doc_id) AS event_id,
         make_timestamp(CAST(round_even(ts_epoch * 1000000, 0) AS BIGINT)) AS event_time,
         COALESCE(actions.state_delta, []) AS delta
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS _copy FROM session_log WHERE document_type = 'adk_event') WHERE _copy = 1 AND ts_epoch IS NOT NULL AND session_id IS NOT NULL) WHERE partial IS NOT TRUE),
d AS (SELECT session_id, event_id, event_time, generate_subscripts(delta, 1) AS pos, unnest(delta) AS kv FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id, kv.key ORDER BY event_time DESC, event_id DESC, pos DESC) AS rn FROM d)
SELECT session_id, kv.key AS state_key, kv.value AS state_value, event_time AS set_at FROM r WHERE rn = 1
