-- Every row of the hospital feed, keyed in feed order.
SELECT row_number() OVER (ORDER BY feed_pos) AS hospital_key, * EXCLUDE (feed_pos)
FROM hospitals
