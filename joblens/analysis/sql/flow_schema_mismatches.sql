-- Columns on which the two ends of a row flow disagree.
WITH flows AS (
    SELECT DISTINCT nameproject, namejob, aud_sourcecomponent AS source_component,
        aud_targetcomponent AS target_component, aud_metaname AS schema_name
    FROM aud_connectioncomponent
    WHERE aud_connectorname = 'FLOW' AND NOT starts_with(aud_targetcomponent, 'tAggregate')
), latest AS (
    SELECT * FROM aud_metadata
    WHERE aud_connector = 'FLOW' AND aud_columnname IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY
        nameproject, namejob, aud_componentvalue, aud_namecomponentview, aud_columnname)
), sent AS (
    SELECT flows.*, aud_columnname AS column_name, aud_type AS sent_type
    FROM flows JOIN latest USING (nameproject, namejob)
    WHERE aud_componentvalue = source_component AND aud_namecomponentview = schema_name
), received AS (
    SELECT flows.*, aud_columnname AS column_name, aud_type AS received_type
    FROM flows JOIN latest USING (nameproject, namejob)
    WHERE aud_componentvalue = target_component AND aud_namecomponentview = target_component
), compared AS (
    SELECT nameproject, namejob, source_component, target_component, schema_name, column_name,
        CASE WHEN received.column_name IS NULL THEN 'not_received'
            WHEN sent.column_name IS NULL THEN 'not_sent'
            WHEN sent_type <> received_type THEN 'type' END AS problem,
        sent_type, received_type
    FROM sent FULL JOIN received
        USING (nameproject, namejob, source_component, target_component, schema_name, column_name)
)
SELECT * FROM compared
SEMI JOIN sent USING (nameproject, namejob, source_component, target_component, schema_name)
SEMI JOIN received USING (nameproject, namejob, source_component, target_component, schema_name)
WHERE problem IS NOT NULL
