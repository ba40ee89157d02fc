-- Unknown ids that exactly one listed id matches but for case and outer spaces.
WITH listed AS (
    SELECT 'patients' AS dimension, patient_id AS id FROM patients
    UNION
    SELECT 'diagnoses', diagnosis_code FROM diagnoses
), used AS (
    SELECT 'patients' AS dimension, patient_id AS id, avg_payment FROM claims
    UNION ALL
    SELECT 'diagnoses', diagnosis_code, avg_payment FROM claims
), orphans AS (
    SELECT dimension, id AS missing_id, count(*) AS total_claims,
        coalesce(sum(round(avg_payment * 100)), 0) / 100 AS total_payments
    FROM used ANTI JOIN listed USING (dimension, id)
    GROUP BY ALL
)
SELECT dimension, missing_id, min(id) AS suggested_id, total_claims, total_payments
FROM orphans JOIN listed USING (dimension)
WHERE trim(id, ' ') <> ''
    AND translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    = translate(trim(missing_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL
HAVING count(*) = 1
