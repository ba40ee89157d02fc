-- The readmission rate per hospital type and weekday of discharge.
WITH last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
)
SELECT hospital_type, isodow(discharge_date) - 1 AS day_of_week,
    dayname(discharge_date) AS day_name, isodow(discharge_date) > 5 AS is_weekend,
    count(*) AS total_claims, round(avg(readmission_flag * 1000)) / 10 AS readmission_rate_pct
FROM claims JOIN last_hospitals USING (provider_id)
WHERE discharge_date IS NOT NULL
GROUP BY ALL
