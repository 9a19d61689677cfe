SELECT
    origin_id AS category_id,
    CASE
        WHEN next_id IS NULL THEN 'rooted'
        WHEN NOT list_contains(path, next_id) THEN 'missing_parent'
        WHEN next_id = origin_id THEN 'in_cycle'
        ELSE 'below_cycle'
    END AS status,
    if(status LIKE '%cycle', NULL, reached_id) AS top_category_id,
    if(status LIKE '%cycle', NULL, depth) AS depth,
    if(status LIKE '%cycle', NULL, array_to_string(path, '/')) AS id_path
FROM (SELECT * FROM ${category_walks} QUALIFY depth = max(depth) OVER (PARTITION BY origin_id))
