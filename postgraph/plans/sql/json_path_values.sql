-- Values at fixed JSON paths of every line: a string's content, other values as JSON text, NULL when absent.
WITH lines AS (
    SELECT line_id, raw, CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS ok FROM post_lines
)
SELECT line_id, '$.id_str' AS path,
       CASE WHEN ok THEN (CASE WHEN json_type(json_extract(raw, '$.id_str')) = 'VARCHAR' THEN json_extract_string(raw, '$.id_str')
                              WHEN json_type(json_extract(raw, '$.id_str')) = 'NULL' THEN NULL
                              ELSE CAST(json_extract(raw, '$.id_str') AS VARCHAR) END) END AS value
FROM lines
UNION ALL
SELECT line_id, '$.user.screen_name' AS path,
       CASE WHEN ok THEN (CASE WHEN json_type(json_extract(raw, '$.user.screen_name')) = 'VARCHAR' THEN json_extract_string(raw, '$.user.screen_name')
                              WHEN json_type(json_extract(raw, '$.user.screen_name')) = 'NULL' THEN NULL
                              ELSE CAST(json_extract(raw, '$.user.screen_name') AS VARCHAR) END) END AS value
FROM lines
UNION ALL
SELECT line_id, '$.user.id_str' AS path,
       CASE WHEN ok THEN (CASE WHEN json_type(json_extract(raw, '$.user.id_str')) = 'VARCHAR' THEN json_extract_string(raw, '$.user.id_str')
                              WHEN json_type(json_extract(raw, '$.user.id_str')) = 'NULL' THEN NULL
                              ELSE CAST(json_extract(raw, '$.user.id_str') AS VARCHAR) END) END AS value
FROM lines
UNION ALL
SELECT line_id, '$.delete.status.id_str' AS path,
       CASE WHEN ok THEN (CASE WHEN json_type(json_extract(raw, '$.delete.status.id_str')) = 'VARCHAR' THEN json_extract_string(raw, '$.delete.status.id_str')
                              WHEN json_type(json_extract(raw, '$.delete.status.id_str')) = 'NULL' THEN NULL
                              ELSE CAST(json_extract(raw, '$.delete.status.id_str') AS VARCHAR) END) END AS value
FROM lines
UNION ALL
SELECT line_id, '$.lang' AS path,
       CASE WHEN ok THEN (CASE WHEN json_type(json_extract(raw, '$.lang')) = 'VARCHAR' THEN json_extract_string(raw, '$.lang')
                              WHEN json_type(json_extract(raw, '$.lang')) = 'NULL' THEN NULL
                              ELSE CAST(json_extract(raw, '$.lang') AS VARCHAR) END) END AS value
FROM lines
