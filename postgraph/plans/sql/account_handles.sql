-- One account id per handle ('@' plus the second space-separated field), the latest line winning.
WITH f AS (SELECT line_id, string_split(line, ' ') AS p FROM account_ids)
SELECT '@' || p[2] AS handle, max_by(p[1], line_id) AS account_id, count(*)::BIGINT AS n_lines
FROM f GROUP BY '@' || p[2]
