-- Variables of plain mappers with the output filters that test them.
WITH variables AS (
    SELECT *, aud_componentvalue AS component, aud_var || '.' || aud_namevar AS variable_name
    FROM aud_vartable
    WHERE aud_componentname = 'tMap' AND component IS NOT NULL AND variable_name IS NOT NULL
), outputs AS (
    SELECT *, aud_componentvalue AS component, aud_outputname AS output_table,
        aud_namecolumnoutput AS output_column
    FROM aud_outputtable
    WHERE aud_componentname = 'tMap' AND component || output_table || output_column IS NOT NULL
)
SELECT nameproject, namejob, component, variable_name, output_table,
    aud_expressionfilteroutput AS expression,
    aud_reject AS reject, aud_rejectinnerjoin AS reject_inner_join
FROM variables JOIN outputs USING (nameproject, namejob, component)
WHERE contains(aud_expressionfilteroutput, variable_name)
QUALIFY row_number() OVER (
    PARTITION BY nameproject, namejob, component, variable_name, output_table
    ORDER BY outputs.row_id DESC) = 1
