SELECT DISTINCT
    md5(concat_ws('|', country, state_province, city)) AS geo_id,
    nullif(COLUMNS(['country', 'state_province', 'city']), '')
FROM raw_sessions
WHERE country <> ''
