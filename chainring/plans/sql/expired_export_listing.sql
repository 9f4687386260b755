-- Exports older than seven days at 2026-01-01T00:00:00Z, once per file.
WITH t AS (SELECT doc_id, session_id, turn.turn_id AS turn_id, timezone('UTC', CAST(turn.created_at AS TIMESTAMPTZ)) AS created_at, turn.user_message AS user_message, turn.agent_response AS agent_response, turn.csv_file_url AS csv_file_url FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS _copy FROM session_log WHERE document_type = 'conversation_turn') WHERE _copy = 1),
x AS (SELECT *, row_number() OVER (PARTITION BY csv_file_url ORDER BY created_at, doc_id) AS rn
      FROM t WHERE csv_file_url IS NOT NULL AND created_at < TIMESTAMP '2025-12-25 00:00:00')
SELECT csv_file_url, session_id, turn_id, created_at, created_at + INTERVAL 7 DAY AS expires_at FROM x WHERE rn = 1
