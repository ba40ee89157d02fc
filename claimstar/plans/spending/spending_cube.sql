-- Claims and payments for every subset of state, category, payer and year.
WITH last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
), last_diagnoses AS (
    SELECT * FROM diagnoses
    WHERE diagnosis_code IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY diagnosis_code)
)
SELECT
    coalesce(nullif(concat_ws(',',
        if(grouping(state) = 0, 'state', NULL), if(grouping(category) = 0, 'category', NULL),
        if(grouping(payer_type) = 0, 'payer_type', NULL), if(grouping(year) = 0, 'year', NULL)
    ), ''), 'total') AS grouped_by,
    state, category, payer_type, year, count(*) AS total_claims,
    coalesce(sum(round(avg_payment * 100)), 0) / 100 AS total_payments
FROM (SELECT *, year(admit_date) AS year FROM claims)
LEFT JOIN last_hospitals USING (provider_id)
LEFT JOIN last_diagnoses USING (diagnosis_code)
GROUP BY CUBE (state, category, payer_type, year)
HAVING count(*) > 0
