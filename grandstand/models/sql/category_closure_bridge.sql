SELECT reached_id AS ancestor_category_id, origin_id AS descendant_category_id, depth
FROM ${category_walks}
