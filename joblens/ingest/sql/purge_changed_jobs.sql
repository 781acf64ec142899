-- The table-parameter cells of jobs that are not on the change list.
SELECT * FROM aud_elementvaluenode
WHERE NOT EXISTS (
    FROM audit_jobs_delta
    WHERE studio_version IS NOT NULL AND project_name = nameproject AND job_name = namejob)
