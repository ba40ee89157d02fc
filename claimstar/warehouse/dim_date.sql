-- One calendar row per day with an admission or a discharge.
WITH days AS (
    SELECT admit_date AS day FROM claims WHERE admit_date IS NOT NULL
    UNION
    SELECT discharge_date FROM claims WHERE discharge_date IS NOT NULL
)
SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day AS full_date,
    year(day) AS year, quarter(day) AS quarter, month(day) AS month, monthname(day) AS month_name,
    weekofyear(day) AS week, isodow(day) - 1 AS day_of_week, dayname(day) AS day_name,
    isodow(day) > 5 AS is_weekend
FROM days
