-- Output expressions that name a known table with an unknown column.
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
), fields AS (
    SELECT nameproject, namejob, component, input_table AS missing_table,
        input_column AS missing_column
    FROM inputs
    UNION
    SELECT nameproject, namejob, component, aud_var, aud_namevar FROM variables
), chains AS (
    SELECT *, unnest(regexp_extract_all(aud_expressionoutput, '[\pL\p{Nd}_.]+')) AS dotted
    FROM outputs
), named AS (
    SELECT DISTINCT nameproject, namejob, component, output_table, output_column,
        split_part(dotted, '.', 1) AS missing_table, split_part(dotted, '.', 2) AS missing_column
    FROM chains
    WHERE missing_table <> '' AND missing_column <> ''
)
SELECT * FROM named
SEMI JOIN fields known_tables USING (nameproject, namejob, component, missing_table)
ANTI JOIN fields USING (nameproject, namejob, component, missing_table, missing_column)
