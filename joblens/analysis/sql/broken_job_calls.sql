-- Calls to jobs that the caller's project does not have.
WITH latest AS (
    SELECT nameproject, namejob, aud_componentvalue AS component,
        aud_valueelementnode AS child_job, translate(trim(child_job, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM aud_elementnode
    WHERE aud_componentname = 'tRunJob' AND aud_nameelementnode = 'PROCESS'
        AND component IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY nameproject, namejob, aud_componentvalue)
), known AS (
    SELECT project_name, job_name, translate(trim(job_name, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS known_as
    FROM audit_jobs
)
SELECT nameproject, namejob, component, child_job,
    CASE WHEN child_job IS NULL OR child_job = '' THEN 'no_name'
        WHEN EXISTS (FROM known WHERE project_name = nameproject AND known_as = folded)
            THEN 'misspelt'
        WHEN EXISTS (FROM known WHERE job_name = child_job) THEN 'other_project'
        ELSE 'unknown' END AS reason
FROM latest
WHERE NOT EXISTS (FROM known WHERE project_name = nameproject AND job_name = child_job)
