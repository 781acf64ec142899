-- Ordered pairs of each plain mapper's join keys.
WITH inputs AS (
    SELECT *, aud_componentvalue AS component, aud_namerowinput AS input_table,
        aud_namecolumninput AS input_column, aud_namerowinput || '.' || aud_namecolumninput AS field
    FROM aud_inputtable
    WHERE aud_componentname = 'tMap' AND component IS NOT NULL AND field IS NOT NULL
), join_keys AS (
    SELECT * FROM inputs
    WHERE regexp_matches(aud_expressionjoin, '[^ \t\r\n]')
    QUALIFY row_number() OVER (
        PARTITION BY nameproject, namejob, component, input_table, input_column
        ORDER BY inputs.row_id DESC) = 1
)
SELECT nameproject, namejob, component, a.input_table, a.input_column,
    b.input_table AS join_table, b.input_column AS join_column,
    replace(a.aud_expressionjoin, chr(10), ' ') AS expression, a.aud_innerjoin AS inner_join,
    contains(b.aud_expressionjoin, a.field) AS is_column_joined
FROM join_keys a JOIN join_keys b USING (nameproject, namejob, component)
