-- Each admission month of the compacted fact, which takes one file per five million rows.
SELECT date_trunc('month', admit_date)::DATE AS admit_month, count(*) AS total_claims,
    sum(claim_key)::BIGINT AS key_sum,
    count(*) FILTER (
        provider_id IN (SELECT provider_id FROM hospitals)
        AND patient_id IN (SELECT patient_id FROM patients)
        AND diagnosis_code IN (SELECT diagnosis_code FROM diagnoses)
    ) AS linked_claims,
    coalesce(sum(round(avg_payment * 100)), 0) / 100 AS total_payments,
    ceil(count(*) / 5000000)::BIGINT AS data_files
FROM (SELECT *, row_number() OVER (ORDER BY feed_pos) AS claim_key FROM claims)
GROUP BY ALL
