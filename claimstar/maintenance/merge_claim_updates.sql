-- Every claim that is not void, in its newest version.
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
)
SELECT * FROM live_claims
