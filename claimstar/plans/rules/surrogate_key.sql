-- Each claim row's gap-free key.
SELECT row_number() OVER (ORDER BY feed_pos) AS claim_key, feed_pos, claim_id
FROM claims
