-- Claims and payments per admission month, before and after the updates.
WITH last_claims AS (
    SELECT * FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), winning_claim_updates AS (
    SELECT * FROM claim_updates
    WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC, update_id DESC) = 1
), live_claims AS (
    SELECT * EXCLUDE (feed_pos, submitted_at), NULL::BIGINT AS last_update_id
    FROM last_claims ANTI JOIN winning_claim_updates USING (claim_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, updated_at, update_kind), update_id
    FROM winning_claim_updates WHERE update_kind IS DISTINCT FROM 'void'
), sides AS (
    SELECT false AS updated, admit_date, avg_payment FROM last_claims
    UNION ALL
    SELECT true, admit_date, avg_payment FROM live_claims
)
SELECT date_trunc('month', admit_date)::DATE AS admit_month,
    count(*) FILTER (NOT updated) AS claims_before,
    count(*) FILTER (updated) AS claims_after,
    coalesce(sum(round(avg_payment * 100)) FILTER (NOT updated), 0) / 100 AS payments_before,
    coalesce(sum(round(avg_payment * 100)) FILTER (updated), 0) / 100 AS payments_after,
    claims_before <> claims_after OR payments_before <> payments_after AS restated
FROM sides
GROUP BY admit_month
