-- First page (20) of each user's live sessions, latest update first.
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
l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, session_id) AS rk
      FROM snap WHERE status IS NULL OR status <> 'deleted')
SELECT user_id, CAST(rk AS INTEGER) AS list_rank, session_id,
       CASE WHEN title IS NULL OR title = '' THEN 'Chat Session' ELSE title END AS title, app_name, updated_at
FROM l WHERE rk <= 20
