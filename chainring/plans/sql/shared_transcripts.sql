-- Full history of live shared sessions.
WITH c AS (
  SELECT change_seq, op, session_id, user_id, app_name, title, is_shared, state,
         CASE op WHEN 'create' THEN 'active' WHEN 'delete' THEN 'deleted' ELSE status END AS status,
         changed_at, CASE WHEN op = 'delete' THEN COALESCE(deleted_at, changed_at) END AS del_at
  FROM session_changes),
f AS (SELECT session_id, MIN(change_seq) AS first_seq FROM c WHERE op = 'create' GROUP BY 1),
e AS (SELECT c.* FROM c JOIN f USING (session_id)
      WHERE c.change_seq >= f.first_seq AND (c.op <> 'create' OR c.change_seq = f.first_seq)),
snap AS (
  SELECT session_id,
         COALESCE(arg_max(user_id, change_seq) FILTER (WHERE user_id IS NOT NULL), 'unknown') AS user_id,
         COALESCE(arg_max(app_name, change_seq) FILTER (WHERE app_name IS NOT NULL), 'unknown') AS app_name,
         arg_max(title, change_seq) FILTER (WHERE title IS NOT NULL) AS title,
         arg_max(status, change_seq) FILTER (WHERE status IS NOT NULL) AS status,
         arg_max(is_shared, change_seq) FILTER (WHERE is_shared IS NOT NULL) AS is_shared,
         arg_max(state, change_seq) FILTER (WHERE state IS NOT NULL) AS state,
         arg_min(changed_at, change_seq) AS created_at, arg_max(changed_at, change_seq) AS updated_at,
         arg_max(del_at, change_seq) FILTER (WHERE del_at IS NOT NULL) AS deleted_at
  FROM e GROUP BY session_id),
s AS (SELECT session_id, title FROM snap WHERE is_shared AND (status IS NULL OR status <> 'deleted')),
t AS (SELECT doc_id, session_id, turn.turn_id AS turn_id, timezone('UTC', CAST(turn.created_at AS TIMESTAMPTZ)) AS created_at, turn.user_message AS user_message, turn.agent_response AS agent_response, turn.csv_file_url AS csv_file_url, turn.visualization_url AS visualization_url, turn.execution_time AS execution_time FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS _copy FROM session_log WHERE document_type = 'conversation_turn') WHERE _copy = 1)
SELECT t.session_id, CAST(row_number() OVER (PARTITION BY t.session_id ORDER BY t.created_at NULLS FIRST, t.turn_id) AS INTEGER) AS position,
       s.title, t.user_message, t.agent_response, t.created_at
FROM t JOIN s ON s.session_id = t.session_id
