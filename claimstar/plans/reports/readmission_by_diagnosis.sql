-- Flagged readmissions and their rate per diagnosis.
WITH last_diagnoses AS (
    SELECT * FROM diagnoses
    WHERE diagnosis_code IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY diagnosis_code)
)
SELECT diagnosis_name, count(*) AS total_claims, sum(readmission_flag)::BIGINT AS readmissions,
    round(avg(readmission_flag * 1000)) / 10 AS readmission_rate_pct
FROM claims JOIN last_diagnoses USING (diagnosis_code)
GROUP BY ALL
ORDER BY readmission_rate_pct DESC, diagnosis_name
