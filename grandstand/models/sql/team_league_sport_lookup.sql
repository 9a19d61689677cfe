WITH nearest AS (
    SELECT origin_id, category_level, category_id, category_name
    FROM ${category_walks}
    JOIN ${stg_categories} ON category_id = reached_id
    QUALIFY row_number() OVER (PARTITION BY origin_id, category_level ORDER BY depth) = 1
)
SELECT
    team.category_id AS team_id,
    team.category_name AS team_name,
    league.category_id AS league_id,
    league.category_name AS league_name,
    sport.category_id AS sport_id,
    sport.category_name AS sport_name
FROM ${stg_categories} AS team
LEFT JOIN nearest AS league
    ON league.origin_id = team.category_id AND league.category_level = 'league'
LEFT JOIN nearest AS sport
    ON sport.origin_id = team.category_id AND sport.category_level = 'sport'
WHERE team.category_level = 'team'
