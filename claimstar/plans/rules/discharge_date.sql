-- The discharge date implied by admission and stay, against the one supplied.
SELECT feed_pos, claim_id,
    CASE WHEN length_of_stay
              BETWEEN DATE '0001-01-01' - admit_date AND DATE '9999-12-31' - admit_date
         THEN admit_date + length_of_stay::INTEGER END AS derived_date,
    coalesce(discharge_date, derived_date) AS filled_date,
    discharge_date - derived_date AS days_off
FROM claims
