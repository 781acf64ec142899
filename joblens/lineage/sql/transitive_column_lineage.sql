-- Plain-mapper output columns with their origins and the fewest expressions between.
WITH RECURSIVE inputs AS (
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
), points AS (
    SELECT nameproject, namejob, component, field, NULL AS body,
        ['input', component, input_table, input_column] AS point
    FROM inputs
    UNION
    SELECT nameproject, namejob, component, variable_name, aud_expressionvar,
        ['variable', component, aud_var, aud_namevar]
    FROM variables
    UNION
    SELECT nameproject, namejob, component, NULL, aud_expressionoutput,
        ['output', component, output_table, output_column]
    FROM outputs
), steps AS (
    SELECT nameproject, namejob, a.point, b.point AS next_point, 1 AS price
    FROM points a JOIN points b USING (nameproject, namejob, component)
    WHERE CASE WHEN contains(b.body, a.field) THEN regexp_matches(
        b.body, '(^|[^\pL\p{Nd}_])' || regexp_escape(a.field) || '($|[^\pL\p{Nd}_])') END
    UNION
    SELECT nameproject, namejob, a.point, b.point, 0
    FROM points a JOIN points b USING (nameproject, namejob)
    WHERE a.point[1] = 'output' AND b.point[1] = 'input' AND a.component <> b.component
        AND a.point[3:4] = b.point[3:4]
), walks AS (
    SELECT nameproject, namejob, point, [point] AS visited, 0 AS hops
    FROM (
        SELECT nameproject, namejob, point FROM points WHERE point[1] = 'input'
        EXCEPT
        SELECT nameproject, namejob, next_point FROM steps)
    UNION ALL
    SELECT nameproject, namejob, next_point, list_append(visited, next_point), hops + price
    FROM walks JOIN steps USING (nameproject, namejob, point)
    WHERE NOT list_contains(visited, next_point)
)
SELECT nameproject, namejob, point[2] AS component, point[3] AS output_table,
    point[4] AS output_column, visited[1][2] AS origin_component, visited[1][3] AS origin_table,
    visited[1][4] AS origin_column, min(hops) AS hops
FROM walks
WHERE point[1] = 'output'
GROUP BY ALL
