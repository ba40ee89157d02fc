-- Each claim priced at its payer's rate, and the actual payment's distance from that.
WITH rates AS (
    FROM (VALUES ('Medicare', 0.38), ('Medicaid', 0.28), ('Private Insurance', 0.52),
                 ('Self-Pay', 0.15)) AS standard (payer_type, rate)
)
SELECT feed_pos, claim_id, payer_type,
    round(covered_charges::DECIMAL(18, 2) * rate, 2)::DOUBLE AS expected_payment,
    (avg_payment::DECIMAL(18, 2) - expected_payment::DECIMAL(18, 2))::DOUBLE AS payment_gap
FROM claims LEFT JOIN rates USING (payer_type)
