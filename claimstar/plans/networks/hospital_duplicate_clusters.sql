-- Hospitals joined by chains of shared phone numbers or addresses.
WITH RECURSIVE last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
), contacts AS (
    SELECT provider_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
        nullif(translate(trim(COLUMNS(['address', 'zip_code']), ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
    FROM last_hospitals
), links AS (
    SELECT x.provider_id AS a, y.provider_id AS b
    FROM contacts x JOIN contacts y USING (digits) WHERE length(digits) = 10
    UNION
    SELECT x.provider_id, y.provider_id FROM contacts x JOIN contacts y USING (address, zip_code)
), reached AS (
    SELECT provider_id, provider_id AS other FROM contacts
    UNION
    SELECT provider_id, b FROM reached JOIN links ON a = other
)
SELECT provider_id, site_id, count(*) OVER (PARTITION BY site_id) AS cluster_size
FROM (SELECT provider_id, min(other) AS site_id FROM reached GROUP BY ALL)
