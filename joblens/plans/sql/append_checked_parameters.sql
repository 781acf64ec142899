-- The verdict on each parameter that is appended to an empty constrained table.
WITH checked AS (
    SELECT *,
        CASE WHEN aud_componentvalue IS NULL OR aud_nameelementnode IS NULL THEN 'null_key'
            WHEN length(aud_valueelementnode) > 4000 THEN 'too_long' END AS fault
    FROM aud_elementnode
)
SELECT row_id,
    coalesce(fault, if(row_id = min(row_id) OVER rivals, 'accepted', 'duplicate_key')) AS verdict
FROM checked
WINDOW rivals AS (PARTITION BY nameproject, namejob, aud_componentvalue, aud_nameelementnode, fault)
