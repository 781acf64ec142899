WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
),
lines AS (
    SELECT doc_id, source, position, line,
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
        FROM split
    )
),
sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
),
boilerplate AS (
    SELECT l.source, l.trimmed
    FROM lines l JOIN sites s ON l.source IS NOT DISTINCT FROM s.source
    WHERE l.trimmed <> ''
    GROUP BY l.source, l.trimmed, s.pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / s.pages > 0.01
),
cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (b.trimmed IS NULL), '') AS text,
        count(b.trimmed) AS n_removed_lines
    FROM lines l
    LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.trimmed = b.trimmed
    GROUP BY doc_id
)
SELECT doc_id, d.source, c.text, coalesce(c.n_removed_lines, 0) AS n_removed_lines
FROM documents d LEFT JOIN cleaned c USING (doc_id)
