-- Issued claim, patient and hospital labels.
WITH last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
), patient_keys AS (
    SELECT patient_id, max(place) AS patient_key
    FROM (SELECT *, row_number() OVER (ORDER BY feed_pos) AS place FROM patients)
    GROUP BY patient_id
)
SELECT claims.feed_pos,
    printf('CLM%08d', row_number() OVER (ORDER BY claims.feed_pos)) AS claim_label,
    printf('PAT%06d', patient_key) AS patient_label,
    hospital_type || ' Hospital of ' || city AS hospital_label
FROM claims
LEFT JOIN last_hospitals USING (provider_id)
LEFT JOIN patient_keys USING (patient_id)
