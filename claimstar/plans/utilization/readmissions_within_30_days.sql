-- Each stay's first readmission within 30 days.
WITH last_claims AS (
    SELECT * FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), stays AS (
    SELECT * FROM last_claims WHERE patient_id IS NOT NULL AND discharge_date >= admit_date
)
SELECT stay.claim_id, stay.patient_id, back.claim_id AS readmit_claim_id,
    back.admit_date - stay.discharge_date AS days_to_readmit,
    back.claim_id IS NOT NULL AS readmitted,
    CASE stay.readmission_flag WHEN 1 THEN readmitted WHEN 0 THEN NOT readmitted END AS flag_agrees
FROM stays stay
LEFT JOIN stays back
    ON back.patient_id = stay.patient_id AND back.admit_date - stay.discharge_date BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY stay.claim_id ORDER BY back.admit_date, back.feed_pos) = 1
