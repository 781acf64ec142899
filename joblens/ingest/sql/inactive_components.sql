-- The components that the latest run found switched off.
SELECT DISTINCT nameproject, namejob, aud_componentvalue
FROM aud_elementnode
WHERE aud_nameelementnode = 'ACTIVATE' AND aud_valueelementnode = 'false'
    AND exec_date = (SELECT max(lastexecutiondate) FROM executiondate)
