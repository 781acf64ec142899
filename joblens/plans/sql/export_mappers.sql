-- The mapper inputs and outputs that a CSV export must give back.
SELECT 'input' AS side, row_id, nameproject, namejob, aud_componentvalue AS component,
    aud_namerowinput AS table_name, aud_namecolumninput AS column_name,
    aud_expressionjoin AS expression, aud_expressionfilterinput AS filter_expression,
    aud_innerjoin AS flag, exec_date
FROM aud_inputtable
UNION ALL
SELECT 'output', row_id, nameproject, namejob, aud_componentvalue, aud_outputname,
    aud_namecolumnoutput, aud_expressionoutput, aud_expressionfilteroutput, aud_reject, exec_date
FROM aud_outputtable
