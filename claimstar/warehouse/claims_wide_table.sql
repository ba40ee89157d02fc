-- Claims that meet all five dimensions, with those dimensions' attributes.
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
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY feed_pos) AS claim_key FROM claims
)
SELECT claim_key, claim_id, hospital_name, h.state AS hospital_state,
    patient_id, p.state AS patient_state,
    CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
         WHEN age < 75 THEN '60-74' ELSE '75+' END AS age_group,
    insurance_type, diagnosis_name, category,
    admit_date, weekofyear(admit_date) AS admit_week,
    discharge_date, dayname(discharge_date) AS discharge_day,
    length_of_stay, covered_charges, avg_payment, payer_type, readmission_flag
FROM numbered
JOIN last_hospitals h USING (provider_id)
JOIN last_patients p USING (patient_id)
JOIN last_diagnoses USING (diagnosis_code)
WHERE admit_date IS NOT NULL AND discharge_date IS NOT NULL
