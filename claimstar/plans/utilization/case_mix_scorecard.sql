-- Observed over expected payment, stay and readmissions per hospital.
WITH last_patients AS (
    SELECT * FROM patients
    WHERE patient_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY patient_id)
), cases AS (
    SELECT claims.*, round(avg_payment * 100) AS paid,
        CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
             WHEN age < 75 THEN '60-74' ELSE '75+' END AS age_group
    FROM claims JOIN last_patients USING (patient_id)
    WHERE provider_id IS NOT NULL AND diagnosis_code IS NOT NULL
), expected AS (
    SELECT *,
        avg(paid) OVER alike AS usual_payment,
        avg(length_of_stay) OVER alike AS usual_stay,
        avg(readmission_flag) OVER alike AS usual_readmission
    FROM cases
    WINDOW alike AS (PARTITION BY diagnosis_code, age_group)
)
SELECT provider_id, count(*) AS total_claims,
    sum(paid) / nullif(sum(usual_payment) FILTER (paid IS NOT NULL), 0)
        AS payment_ratio,
    sum(length_of_stay) / nullif(sum(usual_stay) FILTER (length_of_stay IS NOT NULL), 0)
        AS stay_ratio,
    sum(readmission_flag) / nullif(sum(usual_readmission) FILTER (readmission_flag IS NOT NULL), 0)
        AS readmission_ratio
FROM expected
GROUP BY ALL
