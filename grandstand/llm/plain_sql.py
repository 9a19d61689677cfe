"""DuckDB reference queries for the exact corpus reports, run against a `documents` view."""

QUALITY_FILTER_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, start, array_to_string(words[start : start + 7], ' ') AS content
    FROM (SELECT row_no, words, unnest(range(1, len(words) - 6)) AS start FROM split)
), repeated AS (
    SELECT row_no, count(DISTINCT word) AS n_covered
    FROM (
        SELECT row_no, unnest(range(start, start + 8)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, content) > 1)
    )
    GROUP BY row_no
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND 10 * n_symbols <= n_words
        AND 100 * n_dup_lines <= 45 * len(lines)
        AND 100 * len([1 FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]])
            <= 40 * n_words
        AND 2 * len(regexp_extract_all(body, '[\p{L}\p{M}]')) >= word_chars
        AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM split LEFT JOIN repeated USING (row_no)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, array_to_string(words[start : start + 2], ' ') AS shingle
    FROM (
        SELECT row_no, words, unnest(range(1, greatest(len(words) - 1, 2))) AS start
        FROM split WHERE len(words) > 0
    )
), sizes AS MATERIALIZED (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_no <> b.row_no
        GROUP BY ALL
    )
    JOIN sizes a ON a.row_no = one
    JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM split
    UNION
    SELECT other, doc_id FROM reached JOIN links ON row_no = one
)
SELECT split.doc_id, coalesce(size, 0) AS n_shingles, min(reached.doc_id) AS component_id
FROM split JOIN reached USING (row_no) LEFT JOIN sizes USING (row_no)
GROUP BY row_no, split.doc_id, size
"""
