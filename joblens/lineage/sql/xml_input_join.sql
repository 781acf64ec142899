-- Input columns of XML mappers with the input nodes whose path goes through them.
WITH inputs AS (
    SELECT *, aud_componentvalue AS component, aud_namerowinput AS input_table,
        aud_namecolumninput AS input_column, aud_namerowinput || '.' || aud_namecolumninput AS field
    FROM aud_inputtable
    WHERE aud_componentname = 'tXMLMap' AND component IS NOT NULL AND field IS NOT NULL
)
SELECT DISTINCT nameproject, namejob, component, a.input_table, a.input_column,
    b.input_table AS join_table, b.input_column AS join_column,
    replace(a.aud_expressionjoin, chr(10), ' ') AS expression, true AS is_column_joined
FROM inputs a JOIN inputs b USING (nameproject, namejob, component)
WHERE contains(b.aud_xpath, a.field)
