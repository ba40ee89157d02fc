-- Pairs of a patient's stays at different hospitals that share nights.
WITH last_claims AS (
    SELECT * FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), stays AS (
    SELECT * FROM last_claims WHERE patient_id IS NOT NULL AND discharge_date >= admit_date
)
SELECT a.claim_id AS first_claim_id, b.claim_id AS second_claim_id, patient_id,
    a.provider_id AS first_provider_id, b.provider_id AS second_provider_id,
    least(a.discharge_date, b.discharge_date) - greatest(a.admit_date, b.admit_date)
        AS shared_nights
FROM stays a JOIN stays b USING (patient_id)
WHERE a.feed_pos < b.feed_pos AND a.provider_id <> b.provider_id AND shared_nights > 0
