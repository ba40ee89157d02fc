-- The exported claims as read back: unchanged, but for empty text becoming null.
WITH last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
)
SELECT claims.feed_pos, nullif(claim_id, '') AS claim_id, admit_date, avg_payment,
    nullif(payer_type, '') AS payer_type, nullif(hospital_name, '') AS hospital_name,
    nullif(address, '') AS address, nullif(zip_code, '') AS zip_code
FROM claims LEFT JOIN last_hospitals USING (provider_id)
