WITH tags AS (SELECT * FROM ${stg_content_category} SEMI JOIN raw_categories USING (category_id)),
chosen AS (SELECT content_id, category_id FROM tags WHERE source = 'editorial'),
walks AS ${category_walks},
related AS (
    SELECT content_id, reached_id AS category_id FROM chosen JOIN walks ON origin_id = category_id
    UNION
    SELECT content_id, origin_id FROM chosen JOIN walks ON reached_id = category_id
)
SELECT
    source,
    if(confidence_score IS NULL, NULL, least(9, greatest(0, floor(confidence_score * 10))))::INTEGER
        AS confidence_band,
    count(*) AS tag_count,
    count(exact.content_id) AS exact_matches,
    count(related.content_id) AS related_matches,
    related_matches / tag_count AS agreement_rate
FROM tags
LEFT JOIN (SELECT DISTINCT * FROM chosen) AS exact USING (content_id, category_id)
LEFT JOIN related USING (content_id, category_id)
WHERE source IS DISTINCT FROM 'editorial' AND tags.content_id IN (SELECT content_id FROM chosen)
GROUP BY source, confidence_band
