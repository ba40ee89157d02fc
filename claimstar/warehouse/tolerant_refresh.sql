-- The fact that the CSV delivery gives when columns are bound by name and notations are tolerated.
WITH layouts AS (
    SELECT feed, kinds, string_split(header, ',') AS wanted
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
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
            AS written
    FROM feed_lines JOIN layouts USING (feed)
), shaped_lines AS (
    SELECT *, arg_min(written, line_id) OVER own_file AS named
    FROM split_lines
    WINDOW own_file AS (PARTITION BY feed, file_name)
    QUALIFY line_id > min(line_id) OVER own_file AND arg_min(well_quoted, line_id) OVER own_file
), bound_lines AS (
    SELECT line_id, feed, kinds,
        [CASE WHEN field IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL',
                  'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN',
                  '-1.#QNAN') THEN NULL
              ELSE field END
         FOR field IN [written[list_position(named, name)] FOR name IN wanted]] AS fields,
        [try_strptime(field[:10], ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d']) FOR field IN fields] AS days
    FROM shaped_lines
    WHERE well_quoted AND len(written) = len(named)
        AND list_sort([name FOR name IN named IF list_contains(wanted, name)]) = list_sort(wanted)
), accepted AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY line_id) AS place
    FROM bound_lines
    WHERE list_bool_and([field IS NULL OR CASE kinds[number]
        WHEN 'i' THEN regexp_full_match(field, '-?\d+(\.0+)?')
            AND try_cast(split_part(field, '.', 1) AS BIGINT) IS NOT NULL
        WHEN 'n' THEN regexp_full_match(field, '-?\d+(\.\d+)?')
            AND NOT isinf(try_cast(field AS DOUBLE))
        WHEN 'd' THEN regexp_full_match(field, '(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4})'
                || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND coalesce(year(days[number]) > 0, false)
        ELSE true END FOR field, number IN fields])
), keys AS (
    SELECT feed, max(place) AS place,
        if(feed = 'hospitals', try_cast(split_part(fields[1], '.', 1) AS BIGINT)::VARCHAR,
            fields[1]) AS id
    FROM accepted
    GROUP BY ALL
)
SELECT claim.place AS claim_key, fields[1] AS claim_id,
    hospital.place AS hospital_key, patient.place AS patient_key, diagnosis.place AS diagnosis_key,
    strftime(days[5], '%Y%m%d')::BIGINT AS admit_date_key,
    strftime(days[6], '%Y%m%d')::BIGINT AS discharge_date_key,
    split_part(fields[7], '.', 1)::BIGINT AS length_of_stay,
    fields[8]::DOUBLE AS covered_charges, fields[9]::DOUBLE AS avg_payment,
    fields[10] AS payer_type, fields[11] AS compared_to_national,
    split_part(fields[12], '.', 1)::BIGINT AS readmission_flag
FROM accepted AS claim
LEFT JOIN keys AS hospital ON hospital.feed = 'hospitals'
    AND hospital.id = try_cast(split_part(fields[2], '.', 1) AS BIGINT)::VARCHAR
LEFT JOIN keys AS patient ON patient.feed = 'patients' AND patient.id = fields[3]
LEFT JOIN keys AS diagnosis ON diagnosis.feed = 'diagnoses' AND diagnosis.id = fields[4]
WHERE claim.feed = 'claims'
