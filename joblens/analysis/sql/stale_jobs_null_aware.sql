-- Each stored job's staleness under three-valued logic.
WITH jobs AS (
    SELECT nameproject, namejob, count(*) AS stored_rows FROM aud_elementnode GROUP BY ALL
)
SELECT *, namejob NOT IN (SELECT job_name FROM audit_jobs) AS is_stale,
    EXISTS (FROM audit_jobs WHERE project_name = nameproject AND job_name = namejob)
        AS in_own_project
FROM jobs
