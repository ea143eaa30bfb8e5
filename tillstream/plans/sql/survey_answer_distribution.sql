SELECT country, question, answer, count(*) AS responses,
    count(*) / sum(count(*)) OVER (PARTITION BY country, question) AS share
FROM {{survey_answers}}
GROUP BY country, question, answer
