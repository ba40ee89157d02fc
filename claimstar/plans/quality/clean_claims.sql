-- The last standardised row of each claim.
WITH alphabet AS (
    SELECT 'abcdefghijklmnopqrstuvwxyz' AS small, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capital
), standardised AS (
    SELECT claims.* REPLACE (
        nullif(translate(trim(claim_id, ' '), small, capital), '') AS claim_id,
        nullif(translate(trim(patient_id, ' '), small, capital), '') AS patient_id,
        nullif(translate(trim(diagnosis_code, ' '), small, capital), '') AS diagnosis_code,
        CASE translate(trim(payer_type, ' '), capital, small)
            WHEN 'medicare' THEN 'Medicare' WHEN 'medicaid' THEN 'Medicaid'
            WHEN 'private insurance' THEN 'Private Insurance' WHEN 'self-pay' THEN 'Self-Pay'
            ELSE nullif(trim(payer_type, ' '), '') END AS payer_type,
        CASE translate(trim(compared_to_national, ' '), capital, small)
            WHEN 'above' THEN 'Above' WHEN 'same' THEN 'Same' WHEN 'below' THEN 'Below'
            ELSE nullif(trim(compared_to_national, ' '), '') END AS compared_to_national)
    FROM claims, alphabet
)
SELECT * EXCLUDE (feed_pos, submitted_at), count(*) OVER (PARTITION BY claim_id) AS versions
FROM standardised
WHERE claim_id IS NOT NULL
QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
