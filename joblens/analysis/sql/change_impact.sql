-- Jobs reached from a changed job through callers and readers.
WITH RECURSIVE calls AS (
    SELECT DISTINCT nameproject, namejob AS caller, aud_valueelementnode AS callee
    FROM aud_elementnode
    WHERE aud_componentname = 'tRunJob' AND aud_nameelementnode = 'PROCESS' AND callee IS NOT NULL
), latest AS (
    SELECT *, replace(replace(replace(aud_valueelementnode, '"', ''), '`', ''), '+', ' ') AS cleaned
    FROM aud_elementnode
    WHERE aud_nameelementnode IN ('TABLE', 'FILENAME') AND aud_componentvalue IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY nameproject, namejob, aud_componentvalue, aud_nameelementnode)
), uses AS (
    SELECT nameproject, namejob, aud_nameelementnode AS dataset_kind,
        aud_componentname LIKE '%Input%' AS is_read, translate(trim(cleaned, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS dataset
    FROM latest
    WHERE (is_read OR aud_componentname LIKE '%Output%') AND dataset <> ''
), effects AS (
    SELECT nameproject, callee AS namejob, caller AS affected FROM calls
    UNION
    SELECT nameproject, w.namejob, r.namejob
    FROM uses w JOIN uses r USING (nameproject, dataset_kind, dataset)
    WHERE NOT w.is_read AND r.is_read AND w.namejob <> r.namejob
), reach AS (
    SELECT project_name AS nameproject, job_name AS namejob, 0 AS distance
    FROM audit_jobs_delta
    WHERE project_name || job_name || studio_version IS NOT NULL
    UNION
    SELECT nameproject, affected, distance + 1
    FROM reach JOIN effects USING (nameproject, namejob)
    WHERE distance < (SELECT count(DISTINCT affected) FROM effects)
)
SELECT nameproject, namejob, min(distance) AS distance FROM reach GROUP BY ALL
