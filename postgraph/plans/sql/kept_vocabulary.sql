-- Word-list rows that are three or more ASCII lower-case letters and not stop words.
SELECT pos, name
FROM word_list
WHERE regexp_full_match(name, '[a-z]{3,}') AND name NOT IN (SELECT word FROM stop_words)
