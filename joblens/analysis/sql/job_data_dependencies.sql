-- Pairs of jobs in which one reads what the other writes.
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
SELECT nameproject, w.namejob AS writer_job, r.namejob AS reader_job,
    count(DISTINCT (dataset_kind, dataset)) AS datasets, min(dataset) AS first_dataset
FROM uses w JOIN uses r USING (nameproject, dataset_kind, dataset)
WHERE NOT w.is_read AND r.is_read AND w.namejob <> r.namejob
GROUP BY ALL
