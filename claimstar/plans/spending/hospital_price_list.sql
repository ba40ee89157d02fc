-- Mean charges and payments per hospital and diagnosis, in groups of at least 11 patients.
WITH last_claims AS (
    SELECT * FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), bills AS (
    SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY provider_id, diagnosis_code) AS alike
    FROM last_claims
    WHERE provider_id IS NOT NULL AND patient_id IS NOT NULL
), pooled AS (
    SELECT provider_id, if(alike >= 11, diagnosis_code, NULL) AS code, count(*) AS n,
        count(DISTINCT patient_id) AS patients,
        round(avg(round(covered_charges * 100))) / 100 AS charge,
        round(avg(round(avg_payment * 100))) / 100 AS payment
    FROM bills
    GROUP BY ALL
)
SELECT provider_id, code AS diagnosis_code, patients < 11 AS withheld,
    if(withheld, NULL, n) AS total_claims, if(withheld, NULL, patients) AS patient_count,
    if(withheld, NULL, charge) AS avg_covered_charge, if(withheld, NULL, payment) AS avg_payment
FROM pooled
