-- The fact after a first load and an appended second one.
WITH hospital_keys AS (
    SELECT provider_id, max(place) AS hospital_key
    FROM (SELECT *, row_number() OVER (ORDER BY feed_pos) AS place FROM hospitals)
    GROUP BY provider_id
), patient_keys AS (
    SELECT patient_id, max(place) AS patient_key
    FROM (SELECT *, row_number() OVER (ORDER BY feed_pos) AS place FROM patients)
    GROUP BY patient_id
), diagnosis_keys AS (
    SELECT diagnosis_code, max(place) AS diagnosis_key
    FROM (SELECT *, row_number() OVER (ORDER BY feed_pos) AS place FROM diagnoses)
    GROUP BY diagnosis_code
)
SELECT row_number() OVER (ORDER BY load_no, feed_pos) AS claim_key, load_no, claim_id,
    hospital_key, patient_key, diagnosis_key,
    strftime(admit_date, '%Y%m%d')::BIGINT AS admit_date_key,
    strftime(discharge_date, '%Y%m%d')::BIGINT AS discharge_date_key,
    avg_payment
FROM (SELECT *, if(submitted_at < '2024-07-01', 1, 2)::BIGINT AS load_no FROM claims)
LEFT JOIN hospital_keys USING (provider_id)
LEFT JOIN patient_keys USING (patient_id)
LEFT JOIN diagnosis_keys USING (diagnosis_code)
