-- The components of each job that read and write each table or file.
WITH latest AS (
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
)
SELECT nameproject, namejob, dataset_kind, dataset,
    count(*) FILTER (is_read) AS readers, count(*) FILTER (NOT is_read) AS writers
FROM uses
GROUP BY ALL
