-- Stored texts that use a context variable.
WITH texts AS (
    SELECT *, 'aud_valueelementnode' AS found_in, aud_valueelementnode AS aud_expression
    FROM aud_elementnode
    UNION ALL BY NAME
    SELECT *, 'aud_valueelementref' AS found_in, aud_valueelementref AS aud_expression
    FROM aud_elementvaluenode
    UNION ALL BY NAME
    SELECT *, 'aud_expressionjoin' AS found_in, aud_expressionjoin AS aud_expression
    FROM aud_inputtable WHERE aud_componentname = 'tMap'
    UNION ALL BY NAME
    SELECT *, 'aud_expressionfilterinput' AS found_in, aud_expressionfilterinput AS aud_expression
    FROM aud_inputtable WHERE aud_componentname = 'tMap'
    UNION ALL BY NAME
    SELECT *, 'aud_expressionoutput' AS found_in, aud_expressionoutput AS aud_expression
    FROM aud_outputtable WHERE aud_componentname = 'tMap'
    UNION ALL BY NAME
    SELECT *, 'aud_expressionfilteroutput' AS found_in, aud_expressionfilteroutput AS aud_expression
    FROM aud_outputtable WHERE aud_componentname = 'tMap'
    UNION ALL BY NAME
    SELECT *, 'aud_expressionvar' AS found_in, aud_expressionvar AS aud_expression
    FROM aud_vartable WHERE aud_componentname = 'tMap'
)
SELECT DISTINCT found_in, nameproject, namejob, aud_componentname, aud_componentvalue,
    aud_expression
FROM texts
WHERE contains(aud_expression, 'context.')
