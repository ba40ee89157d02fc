-- Admissions per month against the month and the year before.
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(admit_date)), max(admit_date), INTERVAL 1 MONTH))::DATE
        AS admit_month
    FROM claims
), counts AS (
    SELECT admit_month, count(feed_pos) AS total_claims
    FROM months LEFT JOIN claims ON date_trunc('month', admit_date) = admit_month
    GROUP BY ALL
)
SELECT admit_month, total_claims,
    total_claims - lag(total_claims) OVER in_order AS month_change,
    100 * (total_claims - lag(total_claims) OVER in_order)
        / nullif(lag(total_claims) OVER in_order, 0) AS month_change_pct,
    100 * (total_claims - lag(total_claims, 12) OVER in_order)
        / nullif(lag(total_claims, 12) OVER in_order, 0) AS year_change_pct
FROM counts
WINDOW in_order AS (ORDER BY admit_month)
ORDER BY admit_month
