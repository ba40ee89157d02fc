-- Volume, payment, charge and share paid per payer.
WITH in_cents AS (
    SELECT payer_type, round(avg_payment * 100) AS paid, round(covered_charges * 100) AS charged,
        paid::HUGEINT * 10_000_000_000_000_000_000_000 // nullif(charged, 0)::HUGEINT AS ratio
    FROM claims
)
SELECT payer_type, count(*) AS total_claims,
    round(avg(paid)) / 100 AS avg_payment,
    round(avg(charged)) / 100 AS avg_covered_charge,
    -- Ratios are cut off after 22 places, which the 2 makes up for.
    sign(sum(ratio)) * ((abs(sum(ratio)) // count(ratio) + 2 + 5_000_000_000_000_000_000)
        // 10_000_000_000_000_000_000) / 10 AS payment_ratio_pct
FROM in_cents
GROUP BY ALL
ORDER BY 3 DESC, payer_type
