-- The three best-paid hospitals of each state and year.
WITH last_hospitals AS (
    SELECT * FROM hospitals
    WHERE provider_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY provider_id)
), hospital_years AS (
    SELECT state, year(admit_date) AS year, provider_id, hospital_name, count(*) AS total_claims,
        coalesce(sum(round(avg_payment * 100)), 0) AS paid
    FROM claims JOIN last_hospitals USING (provider_id)
    WHERE admit_date IS NOT NULL
    GROUP BY ALL
)
SELECT state, year,
    row_number() OVER (PARTITION BY state, year ORDER BY paid DESC, provider_id) AS market_rank,
    provider_id, hospital_name, total_claims, paid / 100 AS total_payments,
    paid / nullif(sum(paid) OVER (PARTITION BY state, year), 0) AS market_share
FROM hospital_years
QUALIFY market_rank <= 3
