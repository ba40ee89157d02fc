-- Claims per hospital state and benchmark label.
WITH last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
)
SELECT state, compared_to_national, count(*) AS claim_count
FROM claims JOIN last_hospitals USING (provider_id)
GROUP BY ALL
ORDER BY ALL
