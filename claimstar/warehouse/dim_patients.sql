-- Every row of the patient feed with its age band, keyed in feed order.
SELECT row_number() OVER (ORDER BY feed_pos) AS patient_key, patient_id, age,
    CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
         WHEN age < 75 THEN '60-74' ELSE '75+' END AS age_group,
    gender, race, state, insurance_type
FROM patients
