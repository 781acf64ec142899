-- The rows of components that the latest run found switched off, by table and component.
WITH stored_rows AS (
    SELECT 'aud_elementvaluenode' AS table_name, nameproject, namejob, aud_componentvalue
    FROM aud_elementvaluenode
    UNION ALL
    SELECT 'aud_metadata' AS table_name, nameproject, namejob, aud_componentvalue
    FROM aud_metadata
    UNION ALL
    SELECT 'aud_inputtable' AS table_name, nameproject, namejob, aud_componentvalue
    FROM aud_inputtable
    UNION ALL
    SELECT 'aud_outputtable' AS table_name, nameproject, namejob, aud_componentvalue
    FROM aud_outputtable
    UNION ALL
    SELECT 'aud_vartable' AS table_name, nameproject, namejob, aud_componentvalue
    FROM aud_vartable
), inactive AS (
    SELECT * FROM aud_elementnode
    WHERE aud_nameelementnode = 'ACTIVATE' AND aud_valueelementnode = 'false'
        AND exec_date = (SELECT max(lastexecutiondate) FROM executiondate)
)
SELECT table_name, nameproject, namejob, aud_componentvalue AS component, count(*) AS deleted_rows
FROM stored_rows SEMI JOIN inactive USING (nameproject, namejob, aud_componentvalue)
GROUP BY ALL
