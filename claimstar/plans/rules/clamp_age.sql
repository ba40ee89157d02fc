-- Ages limited to 18 through 95.
SELECT feed_pos, patient_id, age,
    if(age IS NULL, NULL, least(95, greatest(18, age))) AS clamped_age,
    coalesce(age NOT BETWEEN 18 AND 95, false) AS was_clamped
FROM patients
