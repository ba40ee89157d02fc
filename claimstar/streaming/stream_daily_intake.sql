-- Volume and faults per day of submission.
WITH last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
)
SELECT submitted_at::DATE AS submitted_day, count(*) AS total_claims,
    count(*) FILTER (h.feed_pos IS NULL) AS unknown_hospital,
    count(*) FILTER (admit_date IS NULL OR discharge_date IS NULL) AS missing_dates,
    count(*) FILTER (submitted_at::DATE - discharge_date > 90) AS filed_late,
    coalesce(sum(round(avg_payment * 100)), 0) / 100 AS total_payments
FROM claims LEFT JOIN last_hospitals h USING (provider_id)
GROUP BY ALL
