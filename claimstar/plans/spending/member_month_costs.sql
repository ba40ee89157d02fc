-- Members, claims and payments per month and group, from each patient's record for each month.
WITH counted AS (
    SELECT patient_id, date_trunc('month', admit_date)::DATE AS admit_month, avg_payment
    FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id)
), statements AS (
    SELECT patient_id, updated_at, update_id, state, insurance_type FROM patient_updates
    UNION ALL
    SELECT patient_id, '-infinity', feed_pos, state, insurance_type FROM patients
), memberships AS (
    SELECT *
    FROM (SELECT DISTINCT admit_month FROM counted)
    JOIN statements ON updated_at::DATE <= admit_month
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, admit_month ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT admit_month, state, insurance_type, count(DISTINCT patient_id) AS members,
    count(DISTINCT counted.patient_id) AS admitted_members,
    count(counted.patient_id) AS total_claims,
    coalesce(sum(round(avg_payment * 100)), 0) / 100 AS total_payments,
    total_payments / members AS payment_per_member, 1000 * total_claims / members AS claims_per_1000
FROM memberships LEFT JOIN counted USING (patient_id, admit_month)
GROUP BY admit_month, state, insurance_type
