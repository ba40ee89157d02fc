-- Payments per admission month by months until first submission.
WITH first_submissions AS (
    SELECT * FROM claims
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at, feed_pos) = 1
), cells AS (
    SELECT date_trunc('month', admit_date)::DATE AS admit_month,
        greatest(0, date_diff('month', admit_date, submitted_at::DATE)) AS lag_months,
        count(*) AS total_claims, coalesce(sum(round(avg_payment * 100)), 0) AS paid
    FROM first_submissions
    WHERE claim_id IS NOT NULL AND admit_date IS NOT NULL
    GROUP BY ALL
)
SELECT admit_month, lag_months, total_claims, paid / 100 AS total_payments,
    sum(paid) OVER so_far / 100 AS cumulative_payments,
    sum(paid) OVER so_far / nullif(sum(paid) OVER (PARTITION BY admit_month), 0) AS completion
FROM cells
WINDOW so_far AS (PARTITION BY admit_month ORDER BY lag_months)
