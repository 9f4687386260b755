-- Turns rebuilt from ordered events: user text, final text, last agent, elapsed seconds.
WITH e AS (
  SELECT *, SUM(CASE WHEN author = 'user' THEN 1 ELSE 0 END) OVER (
           PARTITION BY session_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS turn_number,
         array_to_string(list_transform(list_filter(parts, lambda x: x.text IS NOT NULL), lambda x: x.text), '') AS texts,
         len(list_filter(parts, lambda x: x.text IS NOT NULL)) AS n_texts,
         partial IS NOT TRUE AND NOT list_bool_or(list_transform(parts, lambda x:
             x.function_call IS NOT NULL OR x.function_response IS NOT NULL)) AS final
  FROM (SELECT session_id, doc_id, COALESCE(event_id, doc_id) AS event_id, COALESCE(author, 'unknown') AS author, partial, make_timestamp(CAST(round_even(ts_epoch * 1000000, 0) AS BIGINT)) AS event_time, list_filter(COALESCE(content.parts, []), lambda x: x.text IS NOT NULL OR x.function_call IS NOT NULL OR x.function_response IS NOT NULL) AS parts FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS _copy FROM session_log WHERE document_type = 'adk_event') WHERE _copy = 1 AND ts_epoch IS NOT NULL AND session_id IS NOT NULL)),
k AS (SELECT *, row_number() OVER (PARTITION BY session_id, turn_number, author = 'user'
                                    ORDER BY event_time DESC, event_id DESC) AS last_rank
      FROM e WHERE turn_number > 0)
SELECT session_id, CAST(turn_number AS INTEGER) AS turn_number,
       max(texts) FILTER (WHERE author = 'user') AS user_text,
       string_agg(texts, '' ORDER BY event_time, event_id) FILTER (WHERE author <> 'user' AND final AND n_texts > 0) AS final_text,
       max(author) FILTER (WHERE author <> 'user' AND last_rank = 1) AS last_agent,
       (epoch_us(max(event_time)) - epoch_us(min(event_time) FILTER (WHERE author = 'user'))) / 1000000.0 AS elapsed_seconds,
       COUNT(*) AS event_count
FROM k GROUP BY session_id, turn_number
