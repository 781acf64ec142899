-- The columns and functions of aggregating components.
WITH cells AS (
    SELECT * FROM aud_elementvaluenode
    WHERE starts_with(aud_componentname, 'tAggregate')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY
        nameproject, namejob, aud_componentvalue, aud_typefield, aud_id, aud_elementref)
)
SELECT nameproject, namejob, aud_componentvalue AS component,
    i.aud_valueelementref AS input_column, o.aud_valueelementref AS output_column,
    if(aud_typefield = 'GROUPBYS', 'GROUPBY', f.aud_valueelementref) AS function_name
FROM (SELECT * FROM cells WHERE aud_elementref = 'INPUT_COLUMN') i
JOIN (SELECT * FROM cells WHERE aud_elementref = 'OUTPUT_COLUMN') o
    USING (nameproject, namejob, aud_componentvalue, aud_typefield, aud_id)
LEFT JOIN (SELECT * FROM cells WHERE aud_elementref = 'FUNCTION') f
    USING (nameproject, namejob, aud_componentvalue, aud_typefield, aud_id)
WHERE aud_typefield = 'GROUPBYS' OR (aud_typefield = 'OPERATIONS' AND f.row_id IS NOT NULL)
