-- Each discharge day and later admission day, 1 to 30 days apart, of two claims of a patient.
WITH counted AS (
    SELECT * FROM claims WHERE discharge_date >= admit_date
)
SELECT DISTINCT patient_id, stay.discharge_date, back.admit_date AS readmit_date,
    back.admit_date - stay.discharge_date AS days_between
FROM counted stay JOIN counted back USING (patient_id)
WHERE stay.claim_id <> back.claim_id AND back.admit_date - stay.discharge_date BETWEEN 1 AND 30
