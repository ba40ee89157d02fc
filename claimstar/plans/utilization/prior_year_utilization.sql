-- Each claim's patient's claims, hospitals and payments of the 365 days before.
WITH last_claims AS (
    SELECT * FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), looking_back AS (
    SELECT c.claim_id, c.patient_id, c.admit_date, c.admit_date - e.admit_date AS days,
        e.provider_id, e.avg_payment
    FROM last_claims c
    LEFT JOIN last_claims e ON e.patient_id = c.patient_id AND e.admit_date < c.admit_date
    WHERE c.patient_id IS NOT NULL AND c.admit_date IS NOT NULL
)
SELECT claim_id, patient_id, admit_date, count(*) FILTER (days <= 365) AS prior_claims,
    count(DISTINCT provider_id) FILTER (days <= 365) AS prior_hospitals,
    coalesce(sum(round(avg_payment * 100)) FILTER (days <= 365), 0) / 100 AS prior_payments,
    min(days) AS days_since_last
FROM looking_back
GROUP BY ALL
