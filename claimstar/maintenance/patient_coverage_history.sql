-- One version per real change of a patient's insurance or state.
WITH last_patients AS (
    SELECT * FROM patients
    WHERE patient_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY patient_id)
), candidates AS (
    SELECT patient_id, insurance_type, state, NULL::TIMESTAMP AS valid_from FROM last_patients
    UNION ALL
    SELECT patient_id, insurance_type, state, updated_at
    FROM patient_updates
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, updated_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM candidates
    WINDOW stated AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER stated = 1
        OR insurance_type IS DISTINCT FROM lag(insurance_type) OVER stated
        OR state IS DISTINCT FROM lag(state) OVER stated
)
SELECT patient_id, row_number() OVER in_order AS version_no, insurance_type, state, valid_from,
    lead(valid_from) OVER in_order AS valid_to, lead(valid_from) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
