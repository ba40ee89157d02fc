-- Sets of diagnoses that enough patients have in full, grown one code at a time.
WITH RECURSIVE diagnosed AS (
    SELECT DISTINCT patient_id, diagnosis_code AS code
    FROM claims SEMI JOIN diagnoses USING (diagnosis_code)
    WHERE patient_id IS NOT NULL
), everyone AS (
    SELECT count(DISTINCT patient_id) AS total FROM diagnosed
), shares AS (
    SELECT *, count(*) OVER (PARTITION BY code) / total AS share FROM diagnosed, everyone
), holders AS (
    SELECT patient_id, code AS codes, code AS last_code, 1::BIGINT AS set_size, share AS by_chance
    FROM shares
    UNION ALL
    SELECT patient_id, codes || '+' || code, code, set_size + 1, by_chance * share
    FROM holders JOIN shares USING (patient_id)
    WHERE code > last_code
    QUALIFY count(*) OVER (PARTITION BY codes, code) >= greatest(5, total / 1000)
)
SELECT codes, set_size, count(*) AS patient_count,
    count(*) / any_value(total) / any_value(by_chance) AS lift
FROM holders, everyone
WHERE set_size > 1
GROUP BY ALL
