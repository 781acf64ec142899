-- Each registered job's least level below the schedule.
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
    WHERE tier <= (SELECT count(*) FROM calls)
)
SELECT project_name, job_name, min(tier) AS depth, min(tier) IS NULL AS is_dead
FROM audit_jobs LEFT JOIN tiers USING (project_name, job_name)
WHERE project_name IS NOT NULL AND job_name IS NOT NULL
GROUP BY ALL
