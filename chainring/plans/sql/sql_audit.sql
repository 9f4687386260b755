-- Forbidden keywords of audited statements passed to run_sql by execute_code calls.
WITH c AS (
  SELECT doc_id, p.function_call.id AS call_id,
         json_extract_string(p.function_call.args_json, '$.code') AS code
  FROM (SELECT doc_id, unnest(content.parts) AS p FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS _copy FROM session_log) WHERE _copy = 1))
  WHERE p.function_call.name = 'execute_code'),
s AS (
  SELECT doc_id, call_id, COALESCE(
           NULLIF(regexp_extract(code, 'run_sql\(\s*(?:"""([\s\S]*?)"""|''''''([\s\S]*?)''''''|"((?:[^"\\]|\\.)*)"|''((?:[^''\\]|\\.)*)'')', 1), ''),
           NULLIF(regexp_extract(code, 'run_sql\(\s*(?:"""([\s\S]*?)"""|''''''([\s\S]*?)''''''|"((?:[^"\\]|\\.)*)"|''((?:[^''\\]|\\.)*)'')', 2), ''),
           NULLIF(regexp_extract(code, 'run_sql\(\s*(?:"""([\s\S]*?)"""|''''''([\s\S]*?)''''''|"((?:[^"\\]|\\.)*)"|''((?:[^''\\]|\\.)*)'')', 3), ''),
           NULLIF(regexp_extract(code, 'run_sql\(\s*(?:"""([\s\S]*?)"""|''''''([\s\S]*?)''''''|"((?:[^"\\]|\\.)*)"|''((?:[^''\\]|\\.)*)'')', 4), '')) AS statement
  FROM c)
SELECT doc_id, call_id, statement,
       list_sort(list_distinct(regexp_extract_all(upper(statement),
         '\b(DROP|DELETE|TRUNCATE|INSERT|UPDATE|ALTER|CREATE|REPLACE|GRANT|REVOKE|EXEC|EXECUTE|XP_CMDSHELL|SP_EXECUTESQL|BACKUP|RESTORE|MERGE)\b', 1))) AS keywords
FROM s
WHERE statement IS NOT NULL AND regexp_matches(upper(regexp_replace(statement, '^[\s\p{Z}\x{85}]+', '')),
      '^(SELECT|WITH|DELETE|UPDATE|INSERT|DROP|CREATE|ALTER|TRUNCATE)')
