-- Input columns of plain mappers with the variables they feed.
WITH inputs AS (
    SELECT *, aud_componentvalue AS component, aud_namerowinput AS input_table,
        aud_namecolumninput AS input_column, aud_namerowinput || '.' || aud_namecolumninput AS field
    FROM aud_inputtable
    WHERE aud_componentname = 'tMap' AND component IS NOT NULL AND field IS NOT NULL
), variables AS (
    SELECT *, aud_componentvalue AS component, aud_var || '.' || aud_namevar AS variable_name
    FROM aud_vartable
    WHERE aud_componentname = 'tMap' AND component IS NOT NULL AND variable_name IS NOT NULL
)
SELECT nameproject, namejob, component, input_table, input_column, variable_name,
    replace(aud_expressionvar, chr(10), ' ') AS expression
FROM inputs JOIN variables USING (nameproject, namejob, component)
WHERE contains(aud_expressionvar, field)
QUALIFY row_number() OVER (
    PARTITION BY nameproject, namejob, component, input_table, input_column, variable_name
    ORDER BY variables.row_id DESC) = 1
