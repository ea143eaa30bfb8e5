WITH daily AS (
    SELECT written_utc::DATE AS text_day, word, count(*) AS occurrences
    FROM {{line_tokens}}
    WHERE written_utc IS NOT NULL AND word <> ''
    GROUP BY ALL
), compared AS (
    SELECT today.text_day, today.word, today.occurrences,
        coalesce(sum(past.occurrences), 0)::BIGINT AS week_before
    FROM daily today
    LEFT JOIN daily past
        ON past.word = today.word AND today.text_day - past.text_day BETWEEN 1 AND 7
    WHERE today.occurrences >= 3
    GROUP BY ALL
), scored AS (SELECT *, occurrences / (week_before + 1) AS score FROM compared)
SELECT text_day,
    (row_number() OVER (PARTITION BY text_day ORDER BY score DESC, word))::INT AS word_rank,
    word, occurrences, week_before, score
FROM scored
QUALIFY word_rank <= 10
