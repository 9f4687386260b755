-- The latest 50 non-partial events per session, numbered oldest first.
WITH e AS (
  SELECT session_id, COALESCE(event_id, doc_id) AS event_id, COALESCE(author, 'unknown') AS author,
         make_timestamp(CAST(round_even(ts_epoch * 1000000, 0) AS BIGINT)) AS event_time
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS _copy FROM session_log WHERE document_type = 'adk_event') WHERE _copy = 1 AND ts_epoch IS NOT NULL AND session_id IS NOT NULL) WHERE partial IS NOT TRUE),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_time DESC, event_id DESC) AS rd FROM e)
SELECT session_id, event_id,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS INTEGER) AS seq,
       event_time, author
FROM r WHERE rd <= 50
