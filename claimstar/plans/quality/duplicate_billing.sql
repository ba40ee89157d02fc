-- Stays billed under several claim ids.
WITH last_claims AS (
    SELECT * FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), bills AS (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id, provider_id, admit_date, diagnosis_code ORDER BY feed_pos) AS place
    FROM last_claims
    WHERE patient_id IS NOT NULL AND provider_id IS NOT NULL
        AND admit_date IS NOT NULL AND diagnosis_code IS NOT NULL
)
SELECT patient_id, provider_id, admit_date, diagnosis_code, count(*) AS claim_count,
    min(claim_id) FILTER (place = 1) AS first_claim_id,
    coalesce(sum(round(avg_payment * 100)) FILTER (place > 1), 0) / 100 AS extra_payments
FROM bills
GROUP BY ALL
HAVING count(*) > 1
