-- Edges of authors with more than three counted lines, with their count.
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
), active AS (
    SELECT author, count(*)::BIGINT AS n_posts FROM a WHERE author IS NOT NULL GROUP BY author HAVING count(*) > 3
), lines AS (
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
), tokens AS (
    SELECT line_id, author, unnest(regexp_extract_all(text, 'https?://[^\s]+|[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|[@#][\p{L}\p{N}_]+|[\p{L}\p{N}_]+(?:[''’-][\p{L}\p{N}_]+)*|[:;=]-?[()DPp]|[.!?]+|[^\s]')) AS token FROM posts
), terms AS (
    SELECT t.author, lower(t.token) AS term
    FROM tokens t LEFT JOIN lexicon x ON x.word = lower(t.token)
    WHERE regexp_full_match(lower(t.token), '[a-z]{3,}') AND coalesce(x.tag, 'N') IN ('N', 'V', '^')
      AND lower(t.token) NOT IN (SELECT word FROM stop_words)
)
SELECT e.author, e.word, e.weight, ac.n_posts
FROM (SELECT author, term AS word, count(*)::BIGINT AS weight FROM terms GROUP BY author, term) e
JOIN active ac ON ac.author = e.author
