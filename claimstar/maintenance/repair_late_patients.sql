-- The dimension rows added for patients that only claims name.
WITH winning_patient_updates AS (
    SELECT * FROM patient_updates
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC, update_id DESC) = 1
), missing AS (
    SELECT patient_id, min(feed_pos) AS first_claim, count(*) AS repaired_claims,
        count(*) FILTER (
            provider_id IN (SELECT provider_id FROM hospitals)
            AND diagnosis_code IN (SELECT diagnosis_code FROM diagnoses)
        ) AS linked_claims
    FROM claims ANTI JOIN patients USING (patient_id)
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
)
SELECT patient_id,
    (SELECT count(*) FROM patients) + row_number() OVER (ORDER BY first_claim) AS patient_key,
    repaired_claims, linked_claims, update_id IS NOT NULL AS resolved, age, state, insurance_type
FROM missing LEFT JOIN winning_patient_updates USING (patient_id)
