-- Each payment's class against the national benchmark.
SELECT feed_pos, claim_id, avg_payment,
    CASE WHEN avg_payment < 18700 THEN 'Below' WHEN avg_payment <= 22000 THEN 'Same'
         WHEN avg_payment > 22000 THEN 'Above' END AS benchmark_class,
    compared_to_national = benchmark_class AS label_agrees
FROM claims
