-- Claims, mean payment and mean stay per age band and insurance.
WITH last_patients AS (
    SELECT * FROM patients
    WHERE patient_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY patient_id)
)
SELECT
    CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
         WHEN age < 75 THEN '60-74' ELSE '75+' END AS age_group,
    insurance_type, count(*) AS total_claims,
    round(avg(round(avg_payment * 100))) / 100 AS avg_payment,
    round(avg(length_of_stay * 10)) / 10 AS avg_los
FROM claims JOIN last_patients USING (patient_id)
GROUP BY ALL
ORDER BY ALL
