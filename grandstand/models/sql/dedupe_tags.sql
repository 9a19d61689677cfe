SELECT *, count(*) OVER (PARTITION BY content_id, category_id) AS tag_count
FROM ${stg_content_category}
QUALIFY 1 = row_number() OVER (
    PARTITION BY content_id, category_id
    ORDER BY
        confidence_score DESC NULLS LAST,
        attribution_weight DESC NULLS LAST,
        relationship_type NULLS LAST,
        source NULLS LAST
)
