WITH models (model_name, column_count) AS (
    VALUES
        ('stg_users', 5),
        ('stg_content', 6),
        ('stg_sessions', 8),
        ('stg_user_content_events', 13),
        ('stg_categories', 5),
        ('stg_content_category', 6),
        ('user_dim', 9),
        ('content_dim', 6),
        ('content_type_dim', 3),
        ('platform_dim', 3),
        ('geo_dim', 4),
        ('date_dim', 9),
        ('category_dim', 5),
        ('content_category_bridge', 6),
        ('category_closure_bridge', 3),
        ('user_content_interaction_fact', 14)
)
SELECT
    model_name,
    if(model_name LIKE 'stg%', 'staging', 'marts') AS layer,
    if(model_name LIKE 'stg%', 'view', 'table') AS materialized_as,
    count(column_name) // column_count AS row_count,
    column_count,
    count(column_name) - count(value) AS null_cells
FROM models
LEFT JOIN ${model_cells} ON table_name = model_name
GROUP BY model_name, column_count
