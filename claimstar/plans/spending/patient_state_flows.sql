-- Claims, patients and payments per home state and hospital state.
WITH last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
), last_patients AS (
    SELECT * FROM patients
    WHERE patient_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY patient_id)
)
SELECT p.state AS patient_state, h.state AS hospital_state, count(*) AS total_claims,
    count(DISTINCT patient_id) AS patient_count,
    coalesce(sum(round(avg_payment * 100)), 0) / 100 AS total_payments,
    count(*) / sum(count(*)) OVER (PARTITION BY p.state) AS claim_share
FROM claims
JOIN last_hospitals h USING (provider_id)
JOIN last_patients p USING (patient_id)
GROUP BY p.state, h.state
