-- The rows of each standard report, and the claims that it covers.
WITH last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
), last_patients AS (
    SELECT * FROM patients
    WHERE patient_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY patient_id)
), last_diagnoses AS (
    SELECT * FROM diagnoses
    WHERE diagnosis_code IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY diagnosis_code)
), located AS (
    FROM claims JOIN last_hospitals USING (provider_id)
), diagnosed AS (
    FROM claims JOIN last_diagnoses USING (diagnosis_code)
), banded AS (
    SELECT insurance_type,
        CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
             WHEN age < 75 THEN '60-74' ELSE '75+' END AS age_group
    FROM claims JOIN last_patients USING (patient_id)
), published AS (
    SELECT 'payments_by_state' AS report, count(*) AS n FROM located GROUP BY state
    UNION ALL
    (SELECT 'top_hospitals', count(*) FROM located GROUP BY hospital_name, city, state
     ORDER BY sum(round(avg_payment * 100)) DESC, hospital_name, city, state LIMIT 10)
    UNION ALL
    SELECT 'payments_by_diagnosis', count(*) FROM diagnosed GROUP BY category, diagnosis_name
    UNION ALL
    SELECT 'payer_mix', count(*) FROM claims GROUP BY payer_type
    UNION ALL
    SELECT 'monthly_trend', count(*) FROM claims WHERE admit_date IS NOT NULL
    GROUP BY last_day(admit_date)
    UNION ALL
    SELECT 'readmission_by_diagnosis', count(*) FROM diagnosed GROUP BY diagnosis_name
    UNION ALL
    SELECT 'benchmark_by_state', count(*) FROM located GROUP BY state, compared_to_national
    UNION ALL
    SELECT 'age_insurance_profile', count(*) FROM banded GROUP BY age_group, insurance_type
    UNION ALL
    (SELECT 'efficient_hospitals', count(*) FROM located GROUP BY hospital_name, state, bed_count
     HAVING count(*) > 100
     ORDER BY round(avg(round(avg_payment * 100))), hospital_name, state, bed_count LIMIT 15)
)
SELECT report, count(n) AS result_rows, coalesce(sum(n), 0)::BIGINT AS claims_covered
FROM unnest([
    'payments_by_state', 'top_hospitals', 'payments_by_diagnosis', 'payer_mix', 'monthly_trend',
    'readmission_by_diagnosis', 'benchmark_by_state', 'age_insurance_profile', 'efficient_hospitals'
]) AS reports (report)
LEFT JOIN published USING (report)
GROUP BY ALL
UNION ALL
SELECT 'table_row_counts', 5, count(*) FROM claims
