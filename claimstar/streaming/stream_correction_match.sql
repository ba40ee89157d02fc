-- Submissions paired with the updates made within 30 days.
SELECT feed_pos, update_id, claim_id, update_kind,
    (epoch_us(updated_at) - epoch_us(submitted_at)) // 3600000000 AS hours_after,
    (if(update_kind = 'void', 0, round(u.avg_payment * 100)) - round(c.avg_payment * 100)) / 100
        AS payment_change
FROM claims c JOIN (SELECT DISTINCT * FROM claim_updates) u USING (claim_id)
WHERE updated_at BETWEEN submitted_at AND submitted_at + INTERVAL 720 HOUR
