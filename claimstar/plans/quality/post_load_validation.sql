-- The figures that a correct load gives on each side of every check.
WITH days AS (
    SELECT admit_date AS day FROM claims WHERE admit_date IS NOT NULL
    UNION
    SELECT discharge_date FROM claims WHERE discharge_date IS NOT NULL
), kept AS (
    SELECT 'claim_rows' AS check_name, count(*) AS value FROM claims
    UNION ALL SELECT 'hospital_rows', count(*) FROM hospitals
    UNION ALL SELECT 'patient_rows', count(*) FROM patients
    UNION ALL SELECT 'diagnosis_rows', count(*) FROM diagnoses
    UNION ALL SELECT 'date_rows', count(*) FROM days
    UNION ALL SELECT 'payment_cents', coalesce(sum(round(avg_payment * 100)), 0) FROM claims
    UNION ALL SELECT 'charge_cents', coalesce(sum(round(covered_charges * 100)), 0) FROM claims
), checks AS (
    SELECT check_name, value AS feed_value, value AS star_value FROM kept
    UNION ALL
    SELECT 'state_report_claims', count(*),
        count(*) FILTER (provider_id IN (SELECT provider_id FROM hospitals))
    FROM claims
    UNION ALL
    SELECT 'diagnosis_report_claims', count(*),
        count(*) FILTER (diagnosis_code IN (SELECT diagnosis_code FROM diagnoses))
    FROM claims
    UNION ALL
    SELECT 'payer_report_claims', count(*), count(*) FROM claims
)
SELECT check_name, feed_value::BIGINT AS feed_value, star_value::BIGINT AS star_value,
    feed_value = star_value AS passed
FROM checks
