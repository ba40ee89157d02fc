-- The insurance of each claim's patient on the day of admission.
WITH last_patients AS (
    SELECT * FROM patients
    WHERE patient_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY patient_id)
), covered AS (
    SELECT c.feed_pos, claim_id, payer_type,
        if(u.update_id IS NULL, p.insurance_type, u.insurance_type) AS insurance_type,
        CASE WHEN u.update_id IS NOT NULL THEN 'update' WHEN p.feed_pos IS NOT NULL THEN 'feed'
             ELSE 'none' END AS basis
    FROM claims c
    LEFT JOIN last_patients p ON p.patient_id = c.patient_id
    LEFT JOIN patient_updates u ON u.patient_id = c.patient_id AND updated_at::DATE <= admit_date
    QUALIFY row_number() OVER (PARTITION BY c.feed_pos ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT feed_pos, claim_id, insurance_type, basis, payer_type = insurance_type AS payer_matches
FROM covered
