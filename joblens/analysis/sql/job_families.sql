-- Jobs tied together by calls in either direction.
WITH RECURSIVE calls AS (
    SELECT DISTINCT nameproject, namejob AS caller, aud_valueelementnode AS callee
    FROM aud_elementnode
    WHERE aud_componentname = 'tRunJob' AND aud_nameelementnode = 'PROCESS' AND callee IS NOT NULL
), jobs AS (
    SELECT DISTINCT nameproject, namejob FROM aud_elementnode
), links AS (
    SELECT calls.nameproject, unnest([caller, callee]) AS other, unnest([callee, caller]) AS peer
    FROM calls JOIN jobs ON jobs.nameproject = calls.nameproject AND namejob = callee
), reach AS (
    SELECT nameproject, namejob, namejob AS other FROM jobs
    UNION
    SELECT nameproject, namejob, peer FROM reach JOIN links USING (nameproject, other)
)
SELECT nameproject, namejob, min(other) AS family, count(*) AS family_size
FROM reach
GROUP BY ALL
