-- Expected against actual payments per hospital and payer.
WITH last_claims AS (
    SELECT * FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), rates AS (
    FROM (VALUES ('Medicare', 0.38), ('Medicaid', 0.28), ('Private Insurance', 0.52),
                 ('Self-Pay', 0.15)) AS standard (payer_type, rate)
), priced AS (
    SELECT provider_id, payer_type, avg_payment::DECIMAL(18, 2) AS paid,
        round(covered_charges::DECIMAL(18, 2) * rate, 2) AS expected
    FROM last_claims JOIN rates USING (payer_type)
    WHERE provider_id IS NOT NULL AND avg_payment IS NOT NULL AND covered_charges > 0
)
SELECT provider_id, payer_type, count(*) AS total_claims,
    sum(expected)::DOUBLE AS expected_total, sum(paid)::DOUBLE AS paid_total,
    count(*) FILTER (paid < expected * 0.85) AS underpaid_claims,
    count(*) FILTER (paid > expected * 1.15) AS overpaid_claims
FROM priced
GROUP BY ALL
