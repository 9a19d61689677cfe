WITH expected AS (
    SELECT DISTINCT
        delivery_no,
        unnest([
            'users', 'content', 'sessions', 'user_content_events', 'categories', 'content_category'
        ]) AS target_table
    FROM landing_records
),
counted AS (
    SELECT
        delivery_no,
        target_table,
        count(DISTINCT file_name) AS file_count,
        count(*) FILTER (record_no <> 1) AS record_count,
        count(reason) AS bad_records
    FROM expected
    LEFT JOIN landing_records USING (delivery_no, target_table)
    LEFT JOIN (SELECT record_id, reason FROM ${landing_rejects}) USING (record_id)
    GROUP BY ALL
),
judged AS (
    SELECT *, bool_and(file_count > 0 AND bad_records = 0) OVER (PARTITION BY delivery_no) AS loaded
    FROM counted
)
SELECT
    *,
    coalesce(last_value(if(loaded, record_count, NULL) IGNORE NULLS) OVER so_far, 0) AS rows_after
FROM judged
WINDOW so_far AS (PARTITION BY target_table ORDER BY delivery_no)
