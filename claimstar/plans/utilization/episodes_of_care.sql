-- Overlapping and back-to-back stays merged per patient.
WITH last_claims AS (
    SELECT * FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), stays AS (
    SELECT * FROM last_claims WHERE patient_id IS NOT NULL AND discharge_date >= admit_date
), marked AS (
    SELECT *, if(admit_date - max(discharge_date) OVER earlier <= 1, 0, 1) AS opens
    FROM stays
    WINDOW earlier AS (
        PARTITION BY patient_id ORDER BY admit_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT patient_id, min(admit_date) AS episode_start, max(discharge_date) AS episode_end,
    count(*) AS stay_count, count(DISTINCT provider_id) AS hospital_count,
    coalesce(sum(round(avg_payment * 100)), 0) / 100 AS total_payments
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY patient_id ORDER BY admit_date) AS episode FROM marked
)
GROUP BY patient_id, episode
