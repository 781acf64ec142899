-- The size and state of each project.
WITH marked AS (
    SELECT *, if(aud_componentvalue IS NULL, NULL, [namejob, aud_componentvalue]) AS component,
        EXISTS (FROM audit_jobs WHERE job_name = namejob) AS is_registered,
        EXISTS (FROM aud_taskexecution WHERE generatedprojectname = nameproject
            AND jobname = namejob) AS is_scheduled,
        exec_date = (SELECT max(lastexecutiondate) FROM executiondate) AS is_fresh
    FROM aud_elementnode
)
SELECT nameproject, count(DISTINCT namejob) AS jobs, count(DISTINCT component) AS components,
    count(DISTINCT component) FILTER (aud_componentname IN ('tMap', 'tXMLMap')) AS mappers,
    count(DISTINCT component)
        FILTER (aud_nameelementnode = 'ACTIVATE' AND aud_valueelementnode = 'false')
        AS switched_off,
    count(DISTINCT namejob) FILTER (NOT is_registered) AS stale_jobs,
    count(DISTINCT namejob) FILTER (is_scheduled) AS scheduled_jobs,
    count(DISTINCT namejob) FILTER (is_fresh) AS fresh_jobs,
    max(exec_date) AS last_loaded
FROM marked
GROUP BY ALL
