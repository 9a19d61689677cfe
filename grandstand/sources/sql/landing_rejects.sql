WITH fields AS ${landed_fields},
unreadable AS (
    SELECT
        record_id, delivery_no, target_table,
        fault AS reason,
        if(fault = 'malformed', NULL, column_name) AS column_name
    FROM fields
    WHERE fault IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY record_id ORDER BY fault = 'missing_value', position
    )
)
SELECT * FROM unreadable
UNION ALL
SELECT record_id, delivery_no, target_table, 'duplicate_key', column_name
FROM fields
WHERE is_key AND record_id NOT IN (SELECT record_id FROM unreadable)
QUALIFY record_id > min(record_id) OVER (PARTITION BY delivery_no, target_table, value)
