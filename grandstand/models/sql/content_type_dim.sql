SELECT DISTINCT
    content_type AS content_type_id,
    content_type,
    array_to_string(
        [
            upper(piece[1]) || lower(piece[2:])
            FOR piece IN regexp_extract_all(replace(content_type, '_', ' '), '(?s)[\pL\p{Nd}]+|.')
        ],
        ''
    ) AS content_type_desc
FROM raw_content
WHERE content_type <> ''
