-- Ids whose listings disagree, with the columns that differ.
WITH cells AS (
    SELECT 'hospitals' AS dimension, provider_id AS listed_id, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hospitals)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (feed_pos, provider_id))))
    UNION ALL
    SELECT 'patients' AS dimension, patient_id AS listed_id, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM patients)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (feed_pos, patient_id))))
    UNION ALL
    SELECT 'diagnoses' AS dimension, diagnosis_code AS listed_id, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM diagnoses)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (feed_pos, diagnosis_code))))
), disagreeing AS (
    SELECT dimension, listed_id, column_name, count(*) AS listings
    FROM cells
    WHERE listed_id IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT [value]) > 1
), used AS (
    SELECT 'hospitals' AS dimension, provider_id::VARCHAR AS listed_id, count(*) AS n
    FROM claims GROUP BY ALL
    UNION ALL
    SELECT 'patients' AS dimension, patient_id::VARCHAR AS listed_id, count(*) AS n
    FROM claims GROUP BY ALL
    UNION ALL
    SELECT 'diagnoses' AS dimension, diagnosis_code::VARCHAR AS listed_id, count(*) AS n
    FROM claims GROUP BY ALL
)
SELECT dimension, listed_id, listings,
    string_agg(column_name, ',' ORDER BY ordinal_position) AS conflicting_columns,
    coalesce(any_value(n), 0) AS total_claims
FROM disagreeing
JOIN information_schema.columns USING (column_name)
LEFT JOIN used USING (dimension, listed_id)
WHERE table_name = dimension
GROUP BY ALL
