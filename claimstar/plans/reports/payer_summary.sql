-- Payers by mean payment.
SELECT payer_type, count(*) AS total_claims,
    round(avg(round(avg_payment * 100))) / 100 AS avg_payment
FROM claims
GROUP BY ALL
ORDER BY 3 DESC, payer_type
