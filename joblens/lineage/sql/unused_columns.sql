-- Input columns that plain mappers do not use.
WITH inputs AS (
    SELECT *, aud_componentvalue AS component, aud_namerowinput AS input_table,
        aud_namecolumninput AS input_column, aud_namerowinput || '.' || aud_namecolumninput AS field
    FROM aud_inputtable
    WHERE aud_componentname = 'tMap' AND component IS NOT NULL AND field IS NOT NULL
), outputs AS (
    SELECT *, aud_componentvalue AS component, aud_outputname AS output_table,
        aud_namecolumnoutput AS output_column
    FROM aud_outputtable
    WHERE aud_componentname = 'tMap' AND component || output_table || output_column IS NOT NULL
), variables AS (
    SELECT *, aud_componentvalue AS component, aud_var || '.' || aud_namevar AS variable_name
    FROM aud_vartable
    WHERE aud_componentname = 'tMap' AND component IS NOT NULL AND variable_name IS NOT NULL
), first_rows AS (
    SELECT * FROM outputs
    QUALIFY row_id = min(row_id) OVER (PARTITION BY nameproject, namejob, component, output_table)
), texts AS (
    SELECT nameproject, namejob, component, aud_expressionoutput AS body FROM outputs
    UNION ALL
    SELECT nameproject, namejob, component, aud_expressionfilteroutput AS body FROM first_rows
    UNION ALL
    SELECT nameproject, namejob, component, aud_expressionvar AS body FROM variables
)
SELECT nameproject, namejob, component, input_table, input_column FROM inputs
EXCEPT
SELECT nameproject, namejob, component, input_table, input_column FROM inputs
WHERE regexp_matches(aud_expressionjoin, '[^ \t\r\n]') OR contains(aud_expressionfilterinput, field)
EXCEPT
SELECT nameproject, namejob, component, input_table, input_column
FROM inputs JOIN texts USING (nameproject, namejob, component)
WHERE contains(body, field)
