-- Ids that claims use and the dimension feeds lack.
WITH orphans AS (
    SELECT 'hospitals' AS dimension, provider_id::VARCHAR AS missing_id, *
    FROM claims ANTI JOIN hospitals USING (provider_id)
    UNION ALL
    SELECT 'patients', patient_id, * FROM claims ANTI JOIN patients USING (patient_id)
    UNION ALL
    SELECT 'diagnoses', diagnosis_code, * FROM claims ANTI JOIN diagnoses USING (diagnosis_code)
)
SELECT dimension, missing_id, count(*) AS total_claims,
    coalesce(sum(round(avg_payment * 100)), 0) / 100 AS total_payments,
    min(admit_date) AS first_admit, max(admit_date) AS last_admit
FROM orphans
GROUP BY ALL
