-- Per author: edges, total weight and heaviest edge of the author-word graph.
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
    SELECT line_id, author, regexp_extract_all(text, 'https?://[^\s]+|[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|[@#][\p{L}\p{N}_]+|[\p{L}\p{N}_]+(?:[''’-][\p{L}\p{N}_]+)*|[:;=]-?[()DPp]|[.!?]+|[^\s]') AS l FROM posts
), tokens AS (
    SELECT line_id, author, unnest(generate_series(0, len(l) - 1))::INTEGER AS pos, unnest(l) AS token FROM split
), terms AS (
    SELECT t.line_id, t.pos, t.author, lower(t.token) AS term
    FROM tokens t LEFT JOIN lexicon x ON x.word = lower(t.token)
    WHERE regexp_full_match(lower(t.token), '[a-z]{3,}') AND coalesce(x.tag, 'N') IN ('N', 'V', '^')
      AND lower(t.token) NOT IN (SELECT word FROM stop_words)
), edges AS (
    SELECT author, term AS word, count(*)::BIGINT AS weight FROM terms GROUP BY author, term
)
SELECT author, count(*)::BIGINT AS n_words, sum(weight)::BIGINT AS total_weight, max(weight)::BIGINT AS max_weight
FROM edges GROUP BY author
