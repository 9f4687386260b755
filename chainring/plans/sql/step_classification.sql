-- A labelled step per qualifying part of every non-user event.
WITH e AS (
  SELECT *, partial IS NOT TRUE AND NOT list_bool_or(list_transform(parts, lambda x:
             x.function_call IS NOT NULL OR x.function_response IS NOT NULL)) AS final
  FROM (SELECT session_id, doc_id, COALESCE(event_id, doc_id) AS event_id, COALESCE(author, 'unknown') AS author, partial, make_timestamp(CAST(round_even(ts_epoch * 1000000, 0) AS BIGINT)) AS event_time, list_filter(COALESCE(content.parts, []), lambda x: x.text IS NOT NULL OR x.function_call IS NOT NULL OR x.function_response IS NOT NULL) AS parts FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS _copy FROM session_log WHERE document_type = 'adk_event') WHERE _copy = 1 AND ts_epoch IS NOT NULL AND session_id IS NOT NULL) WHERE author <> 'user'),
p AS (SELECT doc_id, session_id, author, final, generate_subscripts(parts, 1) - 1 AS part_index,
             unnest(parts) AS x FROM e),
s AS (
  SELECT doc_id, CAST(part_index AS INTEGER) AS part_index, session_id, author,
         CASE WHEN x.function_call IS NOT NULL AND x.function_call.name = 'transfer_to_agent' THEN 'agent_switch'
              WHEN x.function_call IS NOT NULL THEN 'tool_call'
              WHEN x.function_response IS NOT NULL THEN 'tool_response'
              WHEN x.text IS NOT NULL AND final THEN 'content'
              WHEN x.text IS NOT NULL AND length(regexp_replace(x.text, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) > 5 THEN 'thinking'
         END AS step_type,
         CASE WHEN x.function_call IS NOT NULL THEN x.function_call.name
              WHEN x.function_response IS NOT NULL THEN x.function_response.name ELSE x.text END AS detail
  FROM p)
SELECT * FROM s WHERE step_type IS NOT NULL
