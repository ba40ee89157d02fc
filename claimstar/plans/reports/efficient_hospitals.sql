-- The fifteen lowest mean payments among hospitals with over 100 claims.
WITH last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
)
SELECT hospital_name, state, bed_count, count(*) AS total_claims,
    round(avg(round(avg_payment * 100))) / 100 AS avg_payment,
    round(avg(length_of_stay * 10)) / 10 AS avg_los
FROM claims JOIN last_hospitals USING (provider_id)
GROUP BY ALL
HAVING count(*) > 100
ORDER BY 5, hospital_name, state, bed_count
LIMIT 15
