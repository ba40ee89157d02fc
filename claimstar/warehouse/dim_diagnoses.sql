-- Every row of the diagnosis feed, keyed in feed order.
SELECT row_number() OVER (ORDER BY feed_pos) AS diagnosis_key, * EXCLUDE (feed_pos)
FROM diagnoses
