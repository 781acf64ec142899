-- Columns on which a dataset's writers and readers disagree.
WITH latest AS (
    SELECT *, replace(replace(replace(aud_valueelementnode, '"', ''), '`', ''), '+', ' ') AS cleaned
    FROM aud_elementnode
    WHERE aud_nameelementnode IN ('TABLE', 'FILENAME') AND aud_componentvalue IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY nameproject, namejob, aud_componentvalue, aud_nameelementnode)
), uses AS (
    SELECT nameproject, namejob, aud_componentvalue, aud_nameelementnode AS dataset_kind,
        aud_componentname LIKE '%Input%' AS is_read, translate(trim(cleaned, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS dataset
    FROM latest
    WHERE (is_read OR aud_componentname LIKE '%Output%') AND dataset <> ''
), declared AS (
    SELECT * FROM aud_metadata
    WHERE aud_connector = 'FLOW' AND aud_namecomponentview = aud_componentvalue
        AND aud_columnname IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY nameproject, namejob, aud_componentvalue, aud_columnname)
), counts AS (
    SELECT nameproject, dataset_kind, dataset, aud_columnname AS column_name,
        count(*) FILTER (NOT is_read) AS writers, count(*) FILTER (is_read) AS readers,
        min(aud_type) AS first_type, max(aud_type) AS last_type
    FROM uses JOIN declared USING (nameproject, namejob, aud_componentvalue)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN writers = 0 THEN 'never_written' WHEN readers = 0 THEN 'never_read'
        WHEN first_type <> last_type THEN 'type' END AS problem
FROM counts
WINDOW whole AS (PARTITION BY nameproject, dataset_kind, dataset)
QUALIFY sum(writers) OVER whole > 0 AND sum(readers) OVER whole > 0 AND problem IS NOT NULL
