-- Each claim row's hospital key.
WITH hospital_keys AS (
    SELECT provider_id, max(place) AS hospital_key
    FROM (SELECT *, row_number() OVER (ORDER BY feed_pos) AS place FROM hospitals)
    GROUP BY provider_id
)
SELECT feed_pos, claim_id, provider_id, hospital_key
FROM claims LEFT JOIN hospital_keys USING (provider_id)
