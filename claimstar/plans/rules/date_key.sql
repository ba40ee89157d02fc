-- Each claim row's two date keys.
SELECT feed_pos, claim_id,
    strftime(admit_date, '%Y%m%d')::BIGINT AS admit_date_key,
    strftime(discharge_date, '%Y%m%d')::BIGINT AS discharge_date_key
FROM claims
