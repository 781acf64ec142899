-- Jobs that reach themselves through calls, with the loop they share.
WITH RECURSIVE calls AS (
    SELECT DISTINCT nameproject, namejob AS caller, aud_valueelementnode AS callee
    FROM aud_elementnode
    WHERE aud_componentname = 'tRunJob' AND aud_nameelementnode = 'PROCESS' AND callee IS NOT NULL
), reach AS (
    SELECT nameproject, caller AS namejob, callee AS other FROM calls
    UNION
    SELECT reach.nameproject, namejob, callee
    FROM reach JOIN calls ON calls.nameproject = reach.nameproject AND caller = other
), mutual AS (
    SELECT nameproject, namejob, other FROM reach
    INTERSECT
    SELECT nameproject, other, namejob FROM reach
)
SELECT m.nameproject, namejob, min(other) AS cycle_name, count(*) AS cycle_size,
    count(caller) > 0 AS calls_itself
FROM mutual m
LEFT JOIN calls ON calls.nameproject = m.nameproject AND caller = namejob AND callee = namejob
GROUP BY ALL
