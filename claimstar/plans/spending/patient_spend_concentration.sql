-- Spend per percentile of patients, costliest first.
WITH spends AS (
    SELECT coalesce(sum(round(avg_payment * 100)), 0) AS spend
    FROM claims
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
), placed AS (
    SELECT spend,
        ceil(100 * row_number() OVER (ORDER BY spend DESC) / count(*) OVER ())::BIGINT
            AS spend_percentile
    FROM spends
)
SELECT spend_percentile, count(*) AS patient_count, min(spend) / 100 AS lowest_spend,
    sum(spend) / 100 AS total_payments,
    sum(sum(spend)) OVER (ORDER BY spend_percentile) / nullif(sum(sum(spend)) OVER (), 0)
        AS cumulative_share
FROM placed
GROUP BY spend_percentile
ORDER BY spend_percentile
