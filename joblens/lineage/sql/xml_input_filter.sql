-- Input columns of XML mappers that their own tree's filter tests.
WITH inputs AS (
    SELECT *, aud_componentvalue AS component, aud_namerowinput AS input_table,
        aud_namecolumninput AS input_column, aud_namerowinput || '.' || aud_namecolumninput AS field
    FROM aud_inputtable
    WHERE aud_componentname = 'tXMLMap' AND component IS NOT NULL AND field IS NOT NULL
)
SELECT DISTINCT nameproject, namejob, component, input_table, input_column,
    replace(aud_expressionfilterinput, chr(10), ' ') AS expression
FROM inputs
WHERE contains(aud_expressionfilterinput, field)
