-- The bookings and reversals that each claim's versions post.
WITH versions AS (
    SELECT claim_id, 1 AS phase, NULL AS changed_at, feed_pos AS arrival, submitted_at AS posted_at,
        true AS live, provider_id, payer_type, coalesce(avg_payment, 0) AS amount
    FROM claims
    UNION
    SELECT claim_id, 2, updated_at, update_id, updated_at, update_kind IS DISTINCT FROM 'void',
        provider_id, payer_type, coalesce(avg_payment, 0)
    FROM claim_updates
), changes AS (
    SELECT *, row_number() OVER in_order AS step, lag(live, 1, false) OVER in_order AS was_live,
        lag(provider_id) OVER in_order AS old_provider, lag(payer_type) OVER in_order AS old_payer,
        lag(amount) OVER in_order AS old_amount
    FROM versions
    WHERE claim_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY claim_id ORDER BY phase, changed_at, arrival)
    QUALIFY NOT (live AND was_live AND provider_id IS NOT DISTINCT FROM old_provider
        AND payer_type IS NOT DISTINCT FROM old_payer AND amount = old_amount)
), entries AS (
    SELECT claim_id, 2 * step AS place, 'reversal' AS entry_kind, posted_at,
        old_provider AS provider_id, old_payer AS payer_type, 0 - old_amount AS amount
    FROM changes WHERE was_live
    UNION ALL
    SELECT claim_id, 2 * step + 1, 'booking', posted_at, provider_id, payer_type, amount
    FROM changes WHERE live
)
SELECT claim_id, row_number() OVER (PARTITION BY claim_id ORDER BY place) AS entry_no, entry_kind,
    posted_at, provider_id, payer_type, amount
FROM entries
