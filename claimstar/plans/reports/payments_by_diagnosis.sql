-- Claims, mean payment and mean stay per diagnosis.
WITH last_diagnoses AS (
    SELECT * FROM diagnoses
    WHERE diagnosis_code IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY diagnosis_code)
)
SELECT category, diagnosis_name, count(*) AS total_claims,
    round(avg(round(avg_payment * 100))) / 100 AS avg_payment,
    round(avg(length_of_stay * 10)) / 10 AS avg_los
FROM claims JOIN last_diagnoses USING (diagnosis_code)
GROUP BY ALL
ORDER BY 4 DESC, category, diagnosis_name
