-- Each claim row that meets a hospital, with that hospital.
WITH last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
)
SELECT claims.feed_pos, claim_id, hospital_name, city, state, avg_payment
FROM claims JOIN last_hospitals USING (provider_id)
