-- The fact built from the accepted lines of the CSV delivery.
WITH layouts AS (
    FROM (VALUES
        ('hospitals', 'ittttttti',
         'provider_id,hospital_name,address,city,state,zip_code,phone,hospital_type,bed_count'),
        ('patients', 'titttt', 'patient_id,age,gender,race,state,insurance_type'),
        ('diagnoses', 'tttn', 'diagnosis_code,diagnosis_name,category,avg_los_days'),
        ('claims', 'tittddinntti',
         'claim_id,provider_id,patient_id,diagnosis_code,admit_date,discharge_date,length_of_stay,'
         || 'covered_charges,avg_payment,payer_type,compared_to_national,readmission_flag')
    ) AS declared (feed, kinds, header)  -- kinds: text, integer, number, date
), split_lines AS (
    SELECT *,
        line_id = min(line_id) OVER own_file AS is_header,
        arg_min(line_text, line_id) OVER own_file = header AS header_ok,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
         FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM feed_lines JOIN layouts USING (feed)
    WINDOW own_file AS (PARTITION BY feed, file_name)
), checked_lines AS (
    SELECT *,
        CASE WHEN is_header THEN 'header'
             WHEN NOT header_ok THEN 'bad_header'
             WHEN NOT well_quoted OR len(fields) <> len(kinds) THEN 'bad_shape'
             WHEN list_bool_and([field IS NULL OR CASE kinds[place]
                 WHEN 'i' THEN regexp_full_match(field, '-?\d+')
                     AND try_cast(field AS BIGINT) IS NOT NULL
                 WHEN 'n' THEN regexp_full_match(field, '-?\d+(\.\d+)?|NaN')
                     AND NOT isinf(try_cast(field AS DOUBLE))
                 WHEN 'd' THEN regexp_full_match(
                         field, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                     AND coalesce(year(try_cast(field[:10] AS DATE)) > 0, false)
                 ELSE true END FOR field, place IN fields]) THEN 'accepted'
             ELSE 'bad_value' END AS outcome
    FROM split_lines
), keyed AS (
    SELECT feed, fields, row_number() OVER (PARTITION BY feed ORDER BY line_id) AS place
    FROM checked_lines
    WHERE outcome = 'accepted'
), last_keys AS (
    SELECT feed, if(feed = 'hospitals', try_cast(fields[1] AS BIGINT)::VARCHAR, fields[1]) AS id,
        max(place) AS place
    FROM keyed
    GROUP BY ALL
)
SELECT c.place AS claim_key, c.fields[1] AS claim_id,
    h.place AS hospital_key, p.place AS patient_key, d.place AS diagnosis_key,
    replace(c.fields[5][:10], '-', '')::BIGINT AS admit_date_key,
    replace(c.fields[6][:10], '-', '')::BIGINT AS discharge_date_key,
    c.fields[7]::BIGINT AS length_of_stay,
    nullif(c.fields[8], 'NaN')::DOUBLE AS covered_charges,
    nullif(c.fields[9], 'NaN')::DOUBLE AS avg_payment,
    c.fields[10] AS payer_type, c.fields[11] AS compared_to_national,
    c.fields[12]::BIGINT AS readmission_flag
FROM (FROM keyed WHERE feed = 'claims') c
LEFT JOIN (FROM last_keys WHERE feed = 'hospitals') h
    ON h.id = try_cast(c.fields[2] AS BIGINT)::VARCHAR
LEFT JOIN (FROM last_keys WHERE feed = 'patients') p ON p.id = c.fields[3]
LEFT JOIN (FROM last_keys WHERE feed = 'diagnoses') d ON d.id = c.fields[4]
