SELECT record_id, delivery_no, target_table, list(value ORDER BY position) AS field
FROM ${landed_fields}
GROUP BY ALL
HAVING count(fault) = 0
