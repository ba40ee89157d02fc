-- Rows in each star table.
WITH days AS (
    SELECT admit_date AS day FROM claims WHERE admit_date IS NOT NULL
    UNION
    SELECT discharge_date FROM claims WHERE discharge_date IS NOT NULL
)
SELECT 'fact_claims' AS tbl, count(*) AS "rows" FROM claims
UNION ALL SELECT 'dim_hospitals', count(*) FROM hospitals
UNION ALL SELECT 'dim_patients', count(*) FROM patients
UNION ALL SELECT 'dim_diagnoses', count(*) FROM diagnoses
UNION ALL SELECT 'dim_date', count(*) FROM days
