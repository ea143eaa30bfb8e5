SELECT age, gender, country, state_code FROM survey_responses WHERE age < 40
