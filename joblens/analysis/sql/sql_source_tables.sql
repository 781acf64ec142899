-- The tables that follow from or join in components' SQL.
WITH latest AS (
    SELECT *, replace(replace(replace(aud_valueelementnode, '"', ''), '`', ''), '+', ' ') AS cleaned
    FROM aud_elementnode
    WHERE aud_nameelementnode IN ('QUERY', 'sql', 'query') AND aud_componentvalue IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY nameproject, namejob, aud_componentvalue, aud_nameelementnode)
), scanned AS (
    SELECT *, regexp_extract_all(translate(cleaned,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\pL\p{Nd}_.]+|[^ \t\r\n]') AS tokens
    FROM latest
), pairs AS (
    SELECT nameproject, namejob, aud_componentvalue AS component,
        unnest(tokens) AS keyword, unnest(tokens[2:]) AS source_table
    FROM scanned
)
SELECT nameproject, namejob, component, source_table, count(*) AS mentions
FROM pairs
WHERE keyword IN ('from', 'join') AND regexp_matches(source_table, '[\pL\p{Nd}_.]')
GROUP BY ALL
