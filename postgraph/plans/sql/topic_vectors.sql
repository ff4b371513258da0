-- Topic-model lines as an id and an integer vector of any length.
WITH f AS (SELECT line_id, string_split(line, chr(9)) AS p FROM topic_rows)
SELECT line_id, p[1]::BIGINT AS id,
       list_transform(p[2:], lambda x: x::INTEGER) AS topics,
       (len(p) - 1)::INTEGER AS n_topics
FROM f
