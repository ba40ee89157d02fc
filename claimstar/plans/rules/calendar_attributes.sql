-- The calendar attributes of each claim row's admission.
SELECT feed_pos, claim_id, admit_date,
    year(day) AS year, quarter(day) AS quarter, month(day) AS month, monthname(day) AS month_name,
    weekofyear(day) AS week, isodow(day) - 1 AS day_of_week, dayname(day) AS day_name,
    isodow(day) > 5 AS is_weekend
FROM (SELECT *, admit_date AS day FROM claims)
