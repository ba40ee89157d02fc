-- The least-squares payment rate per payer and year.
WITH last_claims AS (
    SELECT * FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), fitted AS (
    SELECT *, year(admit_date) AS year,
        sum(covered_charges * avg_payment) OVER own / sum(covered_charges ** 2) OVER own AS rate
    FROM last_claims
    WHERE payer_type IS NOT NULL AND admit_date IS NOT NULL
        AND covered_charges > 0 AND avg_payment > 0
    WINDOW own AS (PARTITION BY payer_type, year(admit_date))
)
SELECT payer_type, year, count(*) AS fitted_claims, any_value(rate) AS fitted_rate,
    1 - sum((avg_payment - rate * covered_charges) ** 2) / sum(avg_payment ** 2) AS explained_share
FROM fitted
GROUP BY ALL
HAVING count(*) >= 2
