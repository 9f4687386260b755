-- Rule-based title from each session's first user message.
WITH t AS (SELECT doc_id, session_id, turn.turn_id AS turn_id, timezone('UTC', CAST(turn.created_at AS TIMESTAMPTZ)) AS created_at, turn.user_message AS user_message, turn.agent_response AS agent_response, turn.csv_file_url AS csv_file_url, turn.visualization_url AS visualization_url, turn.execution_time AS execution_time FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS _copy FROM session_log WHERE document_type = 'conversation_turn') WHERE _copy = 1),
f AS (SELECT session_id, user_message AS m,
             row_number() OVER (PARTITION BY session_id ORDER BY created_at NULLS LAST, turn_id) AS rn FROM t),
w AS (SELECT session_id, m, regexp_replace(m, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS s FROM f WHERE rn = 1),
l AS (SELECT session_id, m, s, regexp_split_to_array(s, '[\s\p{Z}\x{85}]+') AS words FROM w),
c AS (SELECT session_id, m, s, words,
             list_filter(words, lambda x: lower(x) NOT IN ('can', 'you', 'please', 'help', 'me', 'show', 'tell', 'i',
                                                          'want', 'to', 'need', 'would', 'like')) AS kept FROM l),
j AS (SELECT session_id, m, s,
             array_to_string(list_slice(CASE WHEN len(kept) > 0 THEN kept ELSE words END, 1, 4), ' ') AS t0 FROM c),
u AS (SELECT session_id, m, s, upper(substring(t0, 1, 1)) || substring(t0, 2) AS t1 FROM j)
SELECT session_id,
       CASE WHEN m IS NULL OR s = '' THEN 'New Chat'
            WHEN length(t1) > 25 THEN substring(t1, 1, 22) || '...' ELSE t1 END AS title
FROM u
