-- Input columns of XML mappers with the first output filter, where it tests them.
WITH inputs AS (
    SELECT *, aud_componentvalue AS component, aud_namerowinput AS input_table,
        aud_namecolumninput AS input_column, aud_namerowinput || '.' || aud_namecolumninput AS field
    FROM aud_inputtable
    WHERE aud_componentname = 'tXMLMap' AND component IS NOT NULL AND field IS NOT NULL
), outputs AS (
    SELECT *, aud_componentvalue AS component, aud_outputname AS output_table,
        aud_namecolumnoutput AS output_column
    FROM aud_outputtable
    WHERE aud_componentname = 'tXMLMap' AND component || output_table || output_column IS NOT NULL
), first_filters AS (
    SELECT * FROM outputs
    WHERE aud_expressionfilteroutput IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY nameproject, namejob, component)
)
SELECT DISTINCT nameproject, namejob, component, input_table, input_column,
    output_table, replace(aud_expressionfilteroutput, chr(10), ' ') AS expression
FROM inputs JOIN first_filters USING (nameproject, namejob, component)
WHERE contains(aud_expressionfilteroutput, field)
