-- Variables of XML mappers with the output nodes and filters that use them.
WITH variables AS (
    SELECT *, aud_componentvalue AS component, aud_var || '.' || aud_namevar AS variable_name
    FROM aud_vartable
    WHERE aud_componentname = 'tXMLMap' AND component IS NOT NULL AND variable_name IS NOT NULL
), outputs AS (
    SELECT *, aud_componentvalue AS component, aud_outputname AS output_table,
        aud_namecolumnoutput AS output_column
    FROM aud_outputtable
    WHERE aud_componentname = 'tXMLMap' AND component || output_table || output_column IS NOT NULL
)
SELECT nameproject, namejob, component, variable_name, 'output' AS used_in, output_table,
    output_column, aud_expressionoutput AS expression
FROM variables JOIN outputs USING (nameproject, namejob, component)
WHERE contains(aud_expressionoutput, variable_name)
UNION
SELECT nameproject, namejob, component, variable_name, 'filter', output_table,
    NULL, aud_expressionfilteroutput
FROM variables JOIN outputs USING (nameproject, namejob, component)
WHERE contains(aud_expressionfilteroutput, variable_name)
