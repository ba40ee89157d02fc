-- Nulls, distinct values, the commonest value's rows and the longest text per feed column.
WITH cells AS (
    SELECT 'hospitals' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hospitals)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'patients' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM patients)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'diagnoses' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM diagnoses)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'claims' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM claims)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name AS feed, column_name,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) AS distinct_values,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows,
    max(length(value)) FILTER (data_type = 'VARCHAR') AS max_length
FROM information_schema.columns
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
WHERE table_name IN ('hospitals', 'patients', 'diagnoses', 'claims')
    AND column_name NOT IN ('feed_pos', 'submitted_at')
GROUP BY ALL
