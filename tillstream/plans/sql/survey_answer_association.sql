WITH answers AS (SELECT * FROM {{survey_answers}}),
cells AS (
    SELECT a.question AS question_a, b.question AS question_b, a.answer AS x, b.answer AS y,
        count(*) AS observed
    FROM answers a JOIN answers b ON a.response_id = b.response_id AND a.question < b.question
    WHERE a.answer <> 'NA' AND b.answer <> 'NA'
    GROUP BY ALL
),
across AS (SELECT question_a, question_b, x, sum(observed) AS with_x FROM cells GROUP BY ALL),
down AS (SELECT question_a, question_b, y, sum(observed) AS with_y FROM cells GROUP BY ALL),
sizes AS (SELECT question_a, question_b, sum(observed) AS n FROM cells GROUP BY ALL),
tested AS (
    SELECT question_a, question_b, n, least(count(DISTINCT x), count(DISTINCT y)) - 1 AS freedom,
        sum(pow(coalesce(observed, 0) - with_x * with_y / n, 2) / (with_x * with_y / n))
            AS statistic
    FROM sizes
    JOIN across USING (question_a, question_b)
    JOIN down USING (question_a, question_b)
    LEFT JOIN cells USING (question_a, question_b, x, y)
    GROUP BY question_a, question_b, n
),
questions AS (
    SELECT column_name AS question FROM (DESCRIBE survey_responses)
    WHERE column_type = 'VARCHAR'
        AND column_name NOT IN ('gender', 'country', 'state_code', 'comment_text')
)
SELECT a.question AS question_a, b.question AS question_b, coalesce(n, 0)::BIGINT AS responses,
    CASE WHEN freedom > 0 THEN statistic END AS chi_square,
    CASE WHEN freedom > 0 THEN sqrt(statistic / (n * freedom)) END AS cramers_v
FROM questions a
JOIN questions b ON a.question < b.question
LEFT JOIN tested ON tested.question_a = a.question AND tested.question_b = b.question
