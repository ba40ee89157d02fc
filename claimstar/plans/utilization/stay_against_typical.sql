-- Days spent against typical days per hospital and category.
WITH last_diagnoses AS (
    SELECT * FROM diagnoses
    WHERE diagnosis_code IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY diagnosis_code)
)
SELECT provider_id, category, count(*) AS total_claims,
    sum(length_of_stay)::BIGINT AS actual_days, sum(avg_los_days) AS typical_days,
    sum(length_of_stay) / sum(avg_los_days) AS stay_ratio,
    count(*) FILTER (length_of_stay > 2 * avg_los_days) AS long_stays
FROM claims JOIN last_diagnoses USING (diagnosis_code)
WHERE provider_id IS NOT NULL AND length_of_stay >= 0 AND avg_los_days > 0
GROUP BY ALL
