SELECT platform AS platform_id, platform AS platform_type, platform AS platform_desc
FROM (SELECT DISTINCT platform_type AS platform FROM raw_sessions)
WHERE platform <> ''
