-- Registry rows on each of the first four levels below the schedule.
WITH RECURSIVE calls AS (
    SELECT DISTINCT nameproject, namejob AS caller, aud_valueelementnode AS callee
    FROM aud_elementnode
    WHERE aud_componentname = 'tRunJob' AND aud_nameelementnode = 'PROCESS' AND callee IS NOT NULL
), tiers AS (
    SELECT generatedprojectname AS project_name, jobname AS job_name, 1 AS tier
    FROM aud_taskexecution
    UNION
    SELECT project_name, callee, tier + 1
    FROM tiers JOIN calls ON nameproject = project_name AND caller = job_name
    WHERE tier < 4
)
SELECT project_name, job_name, job_version, studio_version, job_path, job_label,
    CAST(tier AS varchar) AS call_level
FROM audit_jobs JOIN tiers USING (project_name, job_name)
