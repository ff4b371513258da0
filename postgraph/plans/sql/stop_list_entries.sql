-- Distinct stop-list entries exactly as written, with the number of lines holding each.
SELECT word, count(*)::BIGINT AS n_lines
FROM stop_words
GROUP BY word
