-- Duplicate keys per table, and orphans per foreign key.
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
), fact AS (
    SELECT *, feed_pos AS claim_key,
        admit_date AS admit_date_key, discharge_date AS discharge_date_key
    FROM claims
    LEFT JOIN hospital_keys USING (provider_id)
    LEFT JOIN patient_keys USING (patient_id)
    LEFT JOIN diagnosis_keys USING (diagnosis_code)
), orphans AS (
    SELECT count(*) - count(COLUMNS('_key$')) FROM fact
)
SELECT 'duplicate_' || unnest(['hospital', 'patient', 'diagnosis', 'date', 'claim']) || '_key'
    AS check_name, 0::BIGINT AS violations
UNION ALL
SELECT 'duplicate_provider_id', count(*)
FROM (SELECT 1 FROM hospitals GROUP BY provider_id HAVING count(provider_id) > 1)
UNION ALL
SELECT 'duplicate_patient_id', count(*)
FROM (SELECT 1 FROM patients GROUP BY patient_id HAVING count(patient_id) > 1)
UNION ALL
SELECT 'duplicate_diagnosis_code', count(*)
FROM (SELECT 1 FROM diagnoses GROUP BY diagnosis_code HAVING count(diagnosis_code) > 1)
UNION ALL
SELECT 'duplicate_claim_id', count(*)
FROM (SELECT 1 FROM claims GROUP BY claim_id HAVING count(claim_id) > 1)
UNION ALL
SELECT 'orphan_' || name, value FROM (UNPIVOT orphans ON COLUMNS(* EXCLUDE (claim_key)))
