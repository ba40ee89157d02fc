-- Each state's yearly growth in payments, split into volume, price and mix of diagnoses.
WITH last_claims AS (
    SELECT * FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
), paid_claims AS (
    SELECT state, year(admit_date) AS year, diagnosis_code, round(avg_payment * 100) AS paid
    FROM last_claims JOIN last_hospitals USING (provider_id)
    WHERE admit_date IS NOT NULL AND avg_payment > 0
), prices AS (
    SELECT state, year, diagnosis_code, avg(paid) AS price FROM paid_claims GROUP BY ALL
), years AS (
    SELECT c.state, c.year, count(*) AS n, sum(paid) AS paid, sum(coalesce(price, paid)) AS repriced
    FROM paid_claims c
    LEFT JOIN prices p ON p.year = c.year - 1 AND p.state IS NOT DISTINCT FROM c.state
        AND p.diagnosis_code IS NOT DISTINCT FROM c.diagnosis_code
    GROUP BY ALL
)
SELECT y.state, y.year, y.n AS total_claims, y.paid / 100 AS total_payments,
    y.paid / earlier.paid AS growth_ratio, y.n / earlier.n AS volume_ratio,
    y.paid / y.repriced AS price_ratio, (y.repriced / y.n) / (earlier.paid / earlier.n) AS mix_ratio
FROM years y
JOIN years earlier ON earlier.year = y.year - 1 AND earlier.state IS NOT DISTINCT FROM y.state
