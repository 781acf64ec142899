-- The rows of unregistered jobs, counted by table and job.
WITH stored_rows AS (
    SELECT 'aud_elementnode' AS table_name, nameproject, namejob
    FROM aud_elementnode
    UNION ALL
    SELECT 'aud_elementvaluenode' AS table_name, nameproject, namejob
    FROM aud_elementvaluenode
    UNION ALL
    SELECT 'aud_metadata' AS table_name, nameproject, namejob
    FROM aud_metadata
    UNION ALL
    SELECT 'aud_inputtable' AS table_name, nameproject, namejob
    FROM aud_inputtable
    UNION ALL
    SELECT 'aud_outputtable' AS table_name, nameproject, namejob
    FROM aud_outputtable
    UNION ALL
    SELECT 'aud_vartable' AS table_name, nameproject, namejob
    FROM aud_vartable
    UNION ALL
    SELECT 'aud_connectioncomponent' AS table_name, nameproject, namejob
    FROM aud_connectioncomponent
)
SELECT table_name, nameproject, namejob, count(*) AS deleted_rows
FROM stored_rows ANTI JOIN audit_jobs ON job_name = namejob
GROUP BY ALL
