-- Current connection settings that hold a literal.
WITH latest AS (
    SELECT * FROM aud_elementnode
    WHERE aud_nameelementnode IN ('HOST', 'PORT', 'DBNAME', 'USER', 'PASS')
        AND aud_componentvalue IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY nameproject, namejob, aud_componentvalue, aud_nameelementnode)
)
SELECT nameproject, namejob, aud_componentvalue AS component, aud_nameelementnode AS parameter_name,
    coalesce(parameter_name = 'PASS' OR aud_field = 'PASSWORD', false) AS is_secret,
    CASE WHEN NOT is_secret THEN aud_valueelementnode END AS literal
FROM latest
WHERE regexp_matches(aud_valueelementnode, '[^" \t\r\n]')
    AND regexp_full_match(aud_valueelementnode,
        '\s*("([^"\\]|\\.)*"|[0-9]+)\s*(\+\s*("([^"\\]|\\.)*"|[0-9]+)\s*)*')
