-- Every whole-word use of each plain-mapper input column.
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
), texts AS (
    SELECT nameproject, namejob, component, 'in_output' AS place, aud_expressionoutput AS body
    FROM outputs
    UNION
    SELECT nameproject, namejob, component, 'in_output_filter' AS place,
        aud_expressionfilteroutput AS body
    FROM outputs
    UNION
    SELECT nameproject, namejob, component, 'in_join' AS place, aud_expressionjoin AS body
    FROM inputs
    UNION
    SELECT nameproject, namejob, component, 'in_input_filter' AS place,
        aud_expressionfilterinput AS body
    FROM inputs
    UNION
    SELECT nameproject, namejob, component, 'in_variable' AS place, aud_expressionvar AS body
    FROM variables
), found AS (
    SELECT nameproject, namejob, component, input_table, input_column, place
    FROM inputs JOIN texts USING (nameproject, namejob, component)
    WHERE CASE WHEN contains(body, field) THEN regexp_matches(
        body, '(^|[^\pL\p{Nd}_])' || regexp_escape(field) || '($|[^\pL\p{Nd}_])') END
    UNION ALL
    SELECT nameproject, namejob, component, input_table, input_column,
        if(regexp_matches(aud_expressionjoin, '[^ \t\r\n]'), 'is_join_key', 'nowhere')
    FROM inputs
)
SELECT nameproject, namejob, component, input_table, input_column,
    bool_or(place = 'in_output') AS in_output,
    bool_or(place = 'in_output_filter') AS in_output_filter,
    bool_or(place = 'in_join') AS in_join,
    bool_or(place = 'in_input_filter') AS in_input_filter,
    bool_or(place = 'in_variable') AS in_variable,
    bool_or(place = 'is_join_key') AS is_join_key,
    bool_and(place = 'nowhere') AS is_unused
FROM found
GROUP BY ALL
