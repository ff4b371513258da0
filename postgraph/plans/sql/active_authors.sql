-- Authors with more than three counted lines.
WITH a AS (
SELECT line_id, raw,
       CASE WHEN NOT ok THEN NULL
            WHEN sn IS NULL OR json_type(sn) = 'NULL' THEN NULL
            WHEN json_type(sn) = 'VARCHAR' AND json_extract_string(sn, '$') = '' THEN '@EMPTYNAME'
            WHEN json_type(sn) = 'VARCHAR' THEN '@' || json_extract_string(sn, '$')
            ELSE '@' || CAST(sn AS VARCHAR) END AS author,
       CASE WHEN NOT ok THEN 'unparsable'
            WHEN sn IS NULL OR json_type(sn) = 'NULL' THEN 'no_author'
            WHEN tx IS NULL OR json_type(tx) = 'NULL' THEN 'no_text' END AS reason
FROM (
    SELECT line_id, raw, ok,
           CASE WHEN ok THEN json_extract(raw, '$.user.screen_name') END AS sn,
           CASE WHEN ok THEN json_extract(raw, '$.text') END AS tx
    FROM (SELECT line_id, raw, CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS ok FROM post_lines)
)
)
SELECT author, count(*)::BIGINT AS n_posts
FROM a WHERE author IS NOT NULL GROUP BY author HAVING count(*) > 3
