-- A loaded delivery has sound keys, so a check can fail only through a blank, an unknown id or
-- two places with one key. Each fault is listed with the number of checks that it fails, since
-- most show in a staging view and again in a mart.
WITH records AS ${readable_records},
blanks (target_table, position, checks) AS (
    VALUES
        ('content', 4, 2), ('sessions', 1, 1), ('user_content_events', 3, 3), ('categories', 3, 2)
),
links (target_table, position, parent_table, checks) AS (
    VALUES
        ('sessions', 2, 'users', 1),
        ('user_content_events', 2, 'users', 2),
        ('user_content_events', 3, 'sessions', 2),
        ('user_content_events', 4, 'content', 2),
        ('content_category', 1, 'content', 2),
        ('content_category', 2, 'categories', 2)
),
named_ids AS (SELECT *, field[position] AS id FROM records JOIN links USING (target_table)),
known_ids AS (SELECT delivery_no, target_table AS parent_table, field[1] AS id FROM records),
faults AS (
    SELECT delivery_no, 'blank' AS fault, target_table, position, checks
    FROM records JOIN blanks USING (target_table)
    WHERE field[position] = ''
    UNION
    SELECT delivery_no, 'unknown', target_table, position, checks
    FROM named_ids ANTI JOIN known_ids USING (delivery_no, parent_table, id)
    WHERE id <> ''
    UNION
    SELECT delivery_no, 'shared key', target_table, 5, 1
    FROM records
    WHERE target_table = 'sessions' AND field[5] <> ''
    GROUP BY delivery_no, target_table, array_to_string(field[5:7], '|')
    HAVING count(DISTINCT field[5:7]) > 1
),
attempts AS (
    SELECT
        delivery_no,
        loaded,
        if(loaded, coalesce(sum(checks), 0), NULL)::INTEGER AS failed_checks,
        loaded AND failed_checks = 0 AS published
    FROM (SELECT DISTINCT delivery_no, loaded FROM ${raw_snapshot_load})
    LEFT JOIN faults USING (delivery_no)
    GROUP BY delivery_no, loaded
),
live AS (
    SELECT *, max(if(published, delivery_no, NULL)) OVER (ORDER BY delivery_no) AS live_delivery_no
    FROM attempts
),
sizes AS (
    SELECT delivery_no AS live_delivery_no, count(*) AS fact_rows
    FROM ${delivered_interactions}
    GROUP BY ALL
)
SELECT live.*, if(live_delivery_no IS NULL, NULL, coalesce(fact_rows, 0)) AS live_fact_rows
FROM live
LEFT JOIN sizes USING (live_delivery_no)
