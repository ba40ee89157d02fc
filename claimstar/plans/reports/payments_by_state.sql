-- Claims and payments per hospital state.
WITH last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
)
SELECT state, count(*) AS total_claims,
    round(avg(round(avg_payment * 100))) / 100 AS avg_payment,
    sum(round(avg_payment * 100)) / 100 AS total_payments
FROM claims JOIN last_hospitals USING (provider_id)
GROUP BY ALL
ORDER BY total_payments DESC, state
