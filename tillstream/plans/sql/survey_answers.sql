-- One row per distinct response and question.
SELECT response_id, country, question, answer
FROM (SELECT DISTINCT * FROM survey_responses)
UNPIVOT INCLUDE NULLS (answer FOR question IN (
    COLUMNS(* EXCLUDE (response_id, submitted_at, age, gender, country, state_code, comment_text))
))
