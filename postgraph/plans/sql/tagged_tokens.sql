-- Every token of every readable post with its tag: shape rules first, then the lexicon, else N.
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
), split AS (
    SELECT line_id, regexp_extract_all(text, 'https?://[^\s]+|[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|[@#][\p{L}\p{N}_]+|[\p{L}\p{N}_]+(?:[''’-][\p{L}\p{N}_]+)*|[:;=]-?[()DPp]|[.!?]+|[^\s]') AS l FROM posts
), tokens AS (
    SELECT line_id, unnest(generate_series(0, len(l) - 1))::INTEGER AS pos, unnest(l) AS token FROM split
)
SELECT t.line_id, t.pos, t.token,
       CASE WHEN t.token LIKE '@_%' THEN '@'
            WHEN t.token LIKE '#_%' THEN '#'
            WHEN regexp_matches(t.token, '^https?://') OR (t.token LIKE '%@%' AND t.token NOT LIKE '@%') THEN 'U'
            WHEN regexp_full_match(t.token, '[:;=]-?[()DPp]') THEN 'E'
            WHEN regexp_full_match(t.token, '\p{Nd}+') THEN '$'
            WHEN NOT regexp_full_match(t.token, '[\p{L}\p{N}_]+(?:[''’-][\p{L}\p{N}_]+)*') THEN ','
            ELSE coalesce(x.tag, 'N') END AS tag
FROM tokens t LEFT JOIN lexicon x ON x.word = lower(t.token)
