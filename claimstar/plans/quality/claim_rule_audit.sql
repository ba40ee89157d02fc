-- Each claim row and rule that it breaks.
WITH verdicts AS (
    SELECT *, unnest([
        if(discharge_date < admit_date, 'discharge_before_admit', NULL),
        if(length_of_stay <> discharge_date - admit_date, 'stay_mismatch', NULL),
        if(least(covered_charges, avg_payment) < 0, 'negative_amount', NULL),
        if(avg_payment > covered_charges, 'payment_over_charge', NULL),
        if(payer_type NOT IN ('Medicare', 'Medicaid', 'Private Insurance', 'Self-Pay'),
           'unknown_payer', NULL),
        if(compared_to_national NOT IN ('Above', 'Same', 'Below'), 'unknown_label', NULL),
        if(readmission_flag NOT IN (0, 1), 'bad_flag', NULL)
    ]) AS rule_name
    FROM claims
)
SELECT feed_pos, rule_name, claim_id, provider_id
FROM verdicts
WHERE rule_name IS NOT NULL
