-- Chart type, data points, traces and titles of every figure returned by a tool.
WITH r AS (
  SELECT doc_id, p.function_response.response_json AS j
  FROM (SELECT doc_id, unnest(content.parts) AS p FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS _copy FROM session_log) WHERE _copy = 1))
  WHERE p.function_response.response_json IS NOT NULL),
f AS (
  SELECT doc_id, j, CAST(json_extract(j, '$.data') AS JSON[]) AS traces
  FROM r WHERE json_valid(j) AND json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.data')) = 'ARRAY'),
t AS (
  SELECT doc_id, j, traces,
         list_transform(traces, lambda x: COALESCE(json_extract_string(x, '$.type'), 'scatter')) AS types,
         list_bool_or(list_transform(traces, lambda x: COALESCE(json_extract_string(x, '$.type'), 'scatter') = 'scatter'
               AND COALESCE(contains(json_extract_string(x, '$.mode'), 'lines'), FALSE))) AS lines,
         list_sum(list_transform(traces, lambda x: CASE
               WHEN json_type(json_extract(x, '$.x')) = 'ARRAY' THEN json_array_length(json_extract(x, '$.x'))
               WHEN json_type(json_extract(x, '$.y')) = 'ARRAY' THEN json_array_length(json_extract(x, '$.y'))
               ELSE 0 END)) AS points
  FROM f),
c AS (
  SELECT doc_id, j,
         CASE WHEN len(traces) = 0 THEN 'unknown'
              WHEN list_contains(types, 'bar') THEN 'bar_chart'
              WHEN list_contains(types, 'pie') THEN 'pie_chart'
              WHEN list_contains(types, 'scatter') THEN CASE WHEN lines THEN 'line_chart' ELSE 'scatter_plot' END
              WHEN list_contains(types, 'histogram') THEN 'histogram'
              WHEN list_contains(types, 'box') THEN 'box_plot'
              ELSE types[1] END AS chart_type,
         CAST(COALESCE(points, 0) AS BIGINT) AS data_points, CAST(len(traces) AS INTEGER) AS traces_count,
         COALESCE(length(json_extract_string(j, '$.layout.title.text')) > 0, FALSE) AS has_title,
         json_extract_string(j, '$.layout.xaxis.title.text') AS x_title,
         json_extract_string(j, '$.layout.yaxis.title.text') AS y_title
  FROM t),
o AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY j) AS rn FROM c)
SELECT doc_id, chart_type, data_points, traces_count, has_title, x_title, y_title FROM o WHERE rn = 1
