-- The patient dimension after each patient's newest update.
WITH winning_patient_updates AS (
    SELECT * FROM patient_updates
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC, update_id DESC) = 1
), held AS (
    SELECT row_number() OVER (ORDER BY feed_pos) AS patient_key, patient_id,
        feed_pos = max(feed_pos) OVER (PARTITION BY patient_id) AS is_last,
        struct_pack(age, gender, race, state, insurance_type) AS details
    FROM patients
), offered AS (
    SELECT patient_id, struct_pack(age, gender, race, state, insurance_type) AS details,
        (SELECT min(update_id) FROM patient_updates u WHERE u.patient_id = w.patient_id) AS arrival
    FROM winning_patient_updates w
), upserted AS (
    SELECT patient_key, held.patient_id, coalesce(offered.details, held.details) AS details,
        if(arrival IS NOT NULL AND offered.details IS DISTINCT FROM held.details,
           'updated', 'unchanged') AS change_kind
    FROM held LEFT JOIN offered ON offered.patient_id = if(is_last, held.patient_id, NULL)
    UNION ALL
    SELECT (SELECT count(*) FROM held) + row_number() OVER (ORDER BY arrival),
        patient_id, details, 'inserted'
    FROM offered ANTI JOIN held USING (patient_id)
)
SELECT patient_key, patient_id, age,
    CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
         WHEN age < 75 THEN '60-74' ELSE '75+' END AS age_group,
    gender, race, state, insurance_type, change_kind
FROM (SELECT patient_key, patient_id, unnest(details), change_kind FROM upserted)
