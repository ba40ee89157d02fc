-- Nulls in each required column of the star.
WITH hospital_keys AS (
    SELECT provider_id, max(place) AS hospital_key
    FROM (SELECT *, row_number() OVER (ORDER BY feed_pos) AS place FROM hospitals)
    GROUP BY provider_id
), patient_keys AS (
    SELECT patient_id, max(place) AS patient_key
    FROM (SELECT *, row_number() OVER (ORDER BY feed_pos) AS place FROM patients)
    GROUP BY patient_id
), diagnosis_keys AS (
    SELECT diagnosis_code, max(place) AS diagnosis_key
    FROM (SELECT *, row_number() OVER (ORDER BY feed_pos) AS place FROM diagnoses)
    GROUP BY diagnosis_code
), fact AS (
    SELECT *, feed_pos AS claim_key,
        admit_date AS admit_date_key, discharge_date AS discharge_date_key
    FROM claims
    LEFT JOIN hospital_keys USING (provider_id)
    LEFT JOIN patient_keys USING (patient_id)
    LEFT JOIN diagnosis_keys USING (diagnosis_code)
), hospital_nulls AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (SELECT feed_pos AS hospital_key, provider_id, hospital_name, city, state FROM hospitals)
), patient_nulls AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (SELECT feed_pos AS patient_key, patient_id FROM patients)
), diagnosis_nulls AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (SELECT feed_pos AS diagnosis_key, diagnosis_code, diagnosis_name, category FROM diagnoses)
), claim_nulls AS (
    SELECT count(*) - count(COLUMNS('^claim_id$|_key$')) FROM fact
)
SELECT 'dim_hospitals' AS tbl, name AS column_name, value AS null_rows
FROM (UNPIVOT hospital_nulls ON COLUMNS(*))
UNION ALL SELECT 'dim_patients', * FROM (UNPIVOT patient_nulls ON COLUMNS(*))
UNION ALL SELECT 'dim_diagnoses', * FROM (UNPIVOT diagnosis_nulls ON COLUMNS(*))
UNION ALL SELECT 'fact_claims', * FROM (UNPIVOT claim_nulls ON COLUMNS(*))
UNION ALL
SELECT 'dim_date',
    unnest(['date_key', 'full_date', 'year', 'quarter', 'month', 'month_name', 'week',
            'day_of_week', 'day_name', 'is_weekend']),
    0
