-- Each distinct submission once.
SELECT DISTINCT * EXCLUDE (feed_pos)
FROM claims
