-- Hospitals joined by chains of links with at least two transferred patients.
WITH RECURSIVE transfers AS (
    SELECT DISTINCT a.patient_id, a.provider_id AS source, b.provider_id AS target
    FROM claims a JOIN claims b USING (patient_id)
    WHERE a.provider_id <> b.provider_id AND b.admit_date - a.discharge_date IN (0, 1)
), links AS (
    SELECT source AS a, target AS b
    FROM (FROM transfers UNION SELECT patient_id, target, source FROM transfers)
    GROUP BY ALL
    HAVING count(*) >= 2
), reached AS (
    SELECT provider_id, provider_id AS origin FROM claims WHERE provider_id IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = provider_id AND b > origin
)
SELECT provider_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_size,
    (SELECT count(*) FROM links WHERE a = provider_id) AS direct_links
FROM (SELECT provider_id, min(origin) AS network_id FROM reached GROUP BY ALL)
