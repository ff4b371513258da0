-- Fresh edges encoded with the saved lists' ids; unlisted names are dropped.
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
), tokens AS (
    SELECT line_id, author, unnest(regexp_extract_all(text, 'https?://[^\s]+|[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|[@#][\p{L}\p{N}_]+|[\p{L}\p{N}_]+(?:[''’-][\p{L}\p{N}_]+)*|[:;=]-?[()DPp]|[.!?]+|[^\s]')) AS token FROM posts
), terms AS (
    SELECT t.line_id, t.author, lower(t.token) AS term
    FROM tokens t LEFT JOIN lexicon l ON l.word = lower(t.token)
    WHERE regexp_full_match(lower(t.token), '[a-z]{3,}') AND coalesce(l.tag, 'N') IN ('N', 'V', '^')
      AND lower(t.token) NOT IN (SELECT word FROM stop_words)
)
, edges AS (SELECT author, term AS word, count(*)::BIGINT AS weight FROM terms GROUP BY author, term), w AS (SELECT count(*) AS n FROM word_list),
a AS (SELECT name, max(pos) AS pos FROM author_list GROUP BY name),
d AS (SELECT name, max(pos) AS pos FROM word_list GROUP BY name)
SELECT e.author, e.word, e.weight, (a.pos + (SELECT n FROM w))::BIGINT AS src, d.pos::BIGINT AS dst
FROM edges e JOIN a ON a.name = e.author JOIN d ON d.name = e.word
