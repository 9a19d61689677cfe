-- One row per landed record and column: the field's text, its typed value as text, its fault.
WITH records AS (
    SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields
    FROM landing_records
    WHERE record_no <> 1
),
texts AS (
    SELECT
        *,
        array_to_string(fields, ',') = csv_text AND len(fields) = field_count AS well_formed,
        if(
            fields[position] LIKE '"%',
            replace(fields[position][2:-2], '""', '"'),
            nullif(fields[position], '')
        ) AS text
    FROM records
    JOIN ${raw_columns} USING (target_table)
)
SELECT
    record_id, delivery_no, target_table, position, column_name, is_key,
    CASE
        WHEN kind = 'text' THEN text
        WHEN kind = 'instant' THEN if(
            text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-][\d:]+)',
            try_cast(text AS TIMESTAMPTZ)::VARCHAR,
            NULL
        )
        WHEN text NOT SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' THEN NULL
        WHEN kind = 'score' THEN try_cast(text AS DECIMAL(5, 3))::VARCHAR
        WHEN kind = 'weight' THEN try_cast(text AS DECIMAL(6, 3))::VARCHAR
        WHEN text NOT SIMILAR TO '[+-]?\d+' THEN NULL
        WHEN kind = 'bigint' THEN try_cast(text AS BIGINT)::VARCHAR
        WHEN kind = 'int' THEN try_cast(text AS INTEGER)::VARCHAR
        WHEN kind = 'smallint' THEN try_cast(text AS SMALLINT)::VARCHAR
    END AS value,
    CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN text IS NOT NULL AND value IS NULL THEN 'bad_value'
        WHEN text IS NULL AND is_required THEN 'missing_value'
    END AS fault
FROM texts
