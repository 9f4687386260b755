-- The latest ten turns per session, numbered oldest first.
WITH t AS (SELECT doc_id, session_id, turn.turn_id AS turn_id, timezone('UTC', CAST(turn.created_at AS TIMESTAMPTZ)) AS created_at, turn.user_message AS user_message, turn.agent_response AS agent_response, turn.csv_file_url AS csv_file_url FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS _copy FROM session_log WHERE document_type = 'conversation_turn') WHERE _copy = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY created_at DESC NULLS LAST, turn_id DESC) AS rd FROM t)
SELECT session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY created_at NULLS FIRST, turn_id) AS INTEGER) AS position,
       turn_id, created_at, user_message, agent_response
FROM r WHERE rd <= 10
