SELECT word, count(*) AS count FROM {{line_tokens}} GROUP BY word
