-- The fact after both change logs have been applied to it.
WITH hospital_keys AS (
    SELECT provider_id, max(place) AS hospital_key
    FROM (SELECT *, row_number() OVER (ORDER BY feed_pos) AS place FROM hospitals)
    GROUP BY provider_id
), diagnosis_keys AS (
    SELECT diagnosis_code, max(place) AS diagnosis_key
    FROM (SELECT *, row_number() OVER (ORDER BY feed_pos) AS place FROM diagnoses)
    GROUP BY diagnosis_code
), patient_keys AS (
    SELECT patient_id, max(place) AS patient_key
    FROM (SELECT *, row_number() OVER (ORDER BY feed_pos) AS place FROM patients)
    GROUP BY patient_id
    UNION ALL
    SELECT patient_id, (SELECT count(*) FROM patients) + row_number() OVER (ORDER BY min(update_id))
    FROM patient_updates ANTI JOIN patients USING (patient_id)
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
), loaded AS (
    SELECT *, row_number() OVER (ORDER BY feed_pos) AS claim_key FROM claims
), winners AS (
    SELECT *, min(update_id) OVER (PARTITION BY claim_id) AS first_arrival
    FROM claim_updates
    WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC, update_id DESC) = 1
), final AS (
    SELECT * FROM loaded ANTI JOIN winners USING (claim_id)
    UNION ALL BY NAME
    SELECT *, coalesce(highest, (SELECT count(*) FROM claims)
        + row_number() OVER (PARTITION BY highest IS NULL ORDER BY first_arrival)) AS claim_key
    FROM winners
    LEFT JOIN (SELECT claim_id, max(claim_key) AS highest FROM loaded GROUP BY ALL) USING (claim_id)
    WHERE update_kind IS DISTINCT FROM 'void'
)
SELECT claim_key, claim_id, hospital_key, patient_key, diagnosis_key,
    strftime(admit_date, '%Y%m%d')::BIGINT AS admit_date_key,
    strftime(discharge_date, '%Y%m%d')::BIGINT AS discharge_date_key,
    length_of_stay, covered_charges, avg_payment, payer_type, compared_to_national, readmission_flag
FROM final
LEFT JOIN hospital_keys USING (provider_id)
LEFT JOIN patient_keys USING (patient_id)
LEFT JOIN diagnosis_keys USING (diagnosis_code)
