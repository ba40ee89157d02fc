-- How often each claim column differs between last submission and newest update.
WITH last_claims AS (
    SELECT * FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), winning_claim_updates AS (
    SELECT * FROM claim_updates
    WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC, update_id DESC) = 1
), sent AS (
    FROM (SELECT COLUMNS(*)::VARCHAR, coalesce(round(avg_payment * 100), 0) AS paid
          FROM last_claims)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (claim_id, paid))))
), corrected AS (
    FROM (SELECT COLUMNS(*)::VARCHAR, coalesce(round(avg_payment * 100), 0) AS paid
          FROM winning_claim_updates WHERE update_kind IS DISTINCT FROM 'void')
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (claim_id, paid))))
)
SELECT column_name, count(*) AS changed_claims,
    count(*) FILTER (sent.value IS NULL) AS filled_claims,
    count(*) FILTER (corrected.value IS NULL) AS blanked_claims,
    sum(corrected.paid - sent.paid) / 100 AS payment_change
FROM sent JOIN corrected USING (claim_id, column_name)
WHERE sent.value IS DISTINCT FROM corrected.value
GROUP BY ALL
