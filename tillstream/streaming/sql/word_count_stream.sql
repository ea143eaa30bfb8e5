SELECT word, count FROM {{word_count}}
