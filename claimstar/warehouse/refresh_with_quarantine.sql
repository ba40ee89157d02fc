-- Each claim row's keys in a sound star, or the reason why it is set aside.
WITH hospital_keys AS (
    SELECT provider_id, row_number() OVER (ORDER BY feed_pos) AS hospital_key
    FROM hospitals
    WHERE provider_id IS NOT NULL AND hospital_name IS NOT NULL
        AND city IS NOT NULL AND state IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
), patient_keys AS (
    SELECT patient_id, row_number() OVER (ORDER BY feed_pos) AS patient_key
    FROM patients
    WHERE patient_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY patient_id)
), diagnosis_keys AS (
    SELECT diagnosis_code, row_number() OVER (ORDER BY feed_pos) AS diagnosis_key
    FROM diagnoses
    WHERE diagnosis_code IS NOT NULL AND diagnosis_name IS NOT NULL AND category IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY diagnosis_code)
), checked AS (
    SELECT *,
        CASE WHEN claim_id IS NULL THEN 'no_claim_id'
             WHEN admit_date IS NULL THEN 'no_admit_date'
             WHEN discharge_date IS NULL THEN 'no_discharge_date'
             WHEN hospital_key IS NULL THEN 'no_hospital'
             WHEN patient_key IS NULL THEN 'no_patient'
             WHEN diagnosis_key IS NULL THEN 'no_diagnosis' END AS reason
    FROM claims
    LEFT JOIN hospital_keys USING (provider_id)
    LEFT JOIN patient_keys USING (patient_id)
    LEFT JOIN diagnosis_keys USING (diagnosis_code)
)
SELECT feed_pos, reason, row_number() OVER (ORDER BY feed_pos) AS claim_key,
    hospital_key, patient_key, diagnosis_key
FROM checked WHERE reason IS NULL
UNION ALL
SELECT feed_pos, reason, NULL, NULL, NULL, NULL FROM checked WHERE reason IS NOT NULL
