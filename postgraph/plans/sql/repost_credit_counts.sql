-- Repost credits from each posting author to each credited handle.
WITH lines AS (
    SELECT line_id, raw, CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS ok FROM post_lines
), fields AS (
    SELECT line_id, ok,
           CASE WHEN ok THEN json_extract(raw, '$.user.screen_name') END AS sn,
           CASE WHEN ok THEN json_extract(raw, '$.text') END AS tx
    FROM lines
), posts AS (
    SELECT line_id,
           CASE WHEN json_type(sn) = 'VARCHAR' AND json_extract_string(sn, '$') = '' THEN '@EMPTYNAME'
                WHEN json_type(sn) = 'VARCHAR' THEN '@' || json_extract_string(sn, '$')
                ELSE '@' || CAST(sn AS VARCHAR) END AS author,
           CASE WHEN json_type(tx) = 'VARCHAR' THEN json_extract_string(tx, '$') ELSE CAST(tx AS VARCHAR) END AS text
    FROM fields
    WHERE ok AND sn IS NOT NULL AND json_type(sn) <> 'NULL' AND tx IS NOT NULL AND json_type(tx) <> 'NULL'
)
SELECT author, credited, count(*)::BIGINT AS n
FROM (SELECT author, unnest(regexp_extract_all(text, '(?:RT|via|from|retweet)\s+(@[\p{L}\p{N}_]+):', 1)) AS credited FROM posts)
GROUP BY author, credited
