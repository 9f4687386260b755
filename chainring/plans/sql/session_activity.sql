-- Turns, last question time and the start of the last question per session.
WITH t AS (SELECT doc_id, session_id, turn.turn_id AS turn_id, timezone('UTC', CAST(turn.created_at AS TIMESTAMPTZ)) AS created_at, turn.user_message AS user_message, turn.agent_response AS agent_response, turn.csv_file_url AS csv_file_url FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS _copy FROM session_log WHERE document_type = 'conversation_turn') WHERE _copy = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY created_at DESC NULLS LAST, turn_id DESC) AS rn FROM t)
SELECT session_id, COUNT(DISTINCT turn_id) AS turn_count, MAX(created_at) AS last_query_time,
       substring(max(CASE WHEN rn = 1 THEN user_message END), 1, 100) AS last_query
FROM r GROUP BY session_id
