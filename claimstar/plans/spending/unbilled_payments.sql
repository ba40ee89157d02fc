-- The chain-ladder estimate of payments still to come, beside those that came.
WITH first_submissions AS (
    SELECT * FROM claims
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at, feed_pos) = 1
), lagged AS (
    SELECT date_trunc('month', admit_date)::DATE AS admit_month, round(avg_payment * 100) AS paid,
        greatest(0, date_diff('month', admit_date, submitted_at::DATE)) AS waited,
        date_diff('month', admit_date,
            max(admit_date) FILTER (admit_date <= submitted_at) OVER ()) AS age
    FROM first_submissions
    WHERE claim_id IS NOT NULL AND admit_date IS NOT NULL
    QUALIFY age >= 0
), factors AS (
    SELECT step, 1 + added * base / nullif(base * base + thin * thin, 0) AS growth
    FROM (
        SELECT step, sum(paid) FILTER (waited = step) AS added,
            sum(paid) FILTER (waited < step) AS base,
            (SELECT 0.01 * sum(paid) FROM lagged WHERE waited <= age) AS thin
        FROM lagged JOIN (SELECT DISTINCT waited AS step FROM lagged) ON step <= age
        GROUP BY step
    )
), months AS (
    SELECT admit_month, age, coalesce(sum(paid) FILTER (waited <= age), 0) / 100 AS billed,
        coalesce(sum(paid) FILTER (waited > age), 0) / 100 AS billed_later
    FROM lagged
    GROUP BY ALL
)
SELECT admit_month, billed, billed_later,
    billed * (coalesce((SELECT product(growth) FROM factors WHERE step > age), 1) - 1)
        AS expected_later
FROM months
ORDER BY admit_month
