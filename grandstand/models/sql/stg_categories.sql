SELECT * REPLACE (
    nullif(category_name, '') AS category_name,
    nullif(category_level, '') AS category_level,
    nullif(category_desc, '') AS category_desc
)
FROM raw_categories
