-- The four payers' mean payments per diagnosis.
WITH last_diagnoses AS (
    SELECT * FROM diagnoses
    WHERE diagnosis_code IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY diagnosis_code)
)
SELECT diagnosis_code, diagnosis_name, count(*) AS total_claims,
    avg(round(avg_payment * 100)) FILTER (payer_type = 'Medicare') / 100 AS medicare_mean,
    avg(round(avg_payment * 100)) FILTER (payer_type = 'Medicaid') / 100 AS medicaid_mean,
    avg(round(avg_payment * 100)) FILTER (payer_type = 'Private Insurance') / 100 AS private_mean,
    avg(round(avg_payment * 100)) FILTER (payer_type = 'Self-Pay') / 100 AS self_pay_mean,
    private_mean / nullif(medicare_mean, 0) AS private_to_medicare
FROM claims JOIN last_diagnoses USING (diagnosis_code)
GROUP BY diagnosis_code, diagnosis_name
