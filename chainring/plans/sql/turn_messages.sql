-- Turns split into user and assistant messages, first page (50) per session.
WITH t AS (SELECT doc_id, session_id, turn.turn_id AS turn_id, timezone('UTC', CAST(turn.created_at AS TIMESTAMPTZ)) AS created_at, turn.user_message AS user_message, turn.agent_response AS agent_response, turn.csv_file_url AS csv_file_url, turn.visualization_url AS visualization_url, turn.execution_time AS execution_time FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS _copy FROM session_log WHERE document_type = 'conversation_turn') WHERE _copy = 1),
m AS (
  SELECT session_id, created_at, turn_id, 0 AS k, turn_id || '_user' AS message_id, 'user' AS role,
         user_message AS content, NULL::VARCHAR AS csv_file_url, NULL::VARCHAR AS visualization_url,
         NULL::DOUBLE AS execution_time FROM t
  UNION ALL
  SELECT session_id, created_at, turn_id, 1, turn_id || '_assistant', 'assistant', agent_response,
         csv_file_url, visualization_url, execution_time FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY created_at NULLS FIRST, turn_id, k) AS position
      FROM m WHERE content IS NOT NULL AND regexp_replace(content, '[\s\p{Z}\x{85}]', '', 'g') <> '')
SELECT session_id, CAST(position AS INTEGER) AS position, message_id, role, content, created_at, csv_file_url,
       visualization_url, execution_time
FROM r WHERE position <= 50
