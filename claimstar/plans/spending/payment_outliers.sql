-- Claims paid over three quartile distances above their peers' upper quartile.
WITH peers AS (
    SELECT diagnosis_code, payer_type, list_sort(list(round(avg_payment * 100))) AS paid
    FROM claims
    WHERE avg_payment IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
), quartiles AS (
    SELECT diagnosis_code, payer_type,
        paid[ceil(len(paid) / 4)::BIGINT] AS low, paid[ceil(3 * len(paid) / 4)::BIGINT] AS high
    FROM peers
)
SELECT feed_pos, claim_id, provider_id, diagnosis_code, payer_type, avg_payment,
    low / 100 AS lower_quartile, high / 100 AS upper_quartile
FROM claims JOIN quartiles USING (diagnosis_code, payer_type)
WHERE round(avg_payment * 100) > high + 3 * (high - low)
