-- The latest row of each schema column other than the error columns.
SELECT nameproject, namejob, aud_componentvalue, aud_connector, aud_namecomponentview,
    aud_columnname, aud_componentname, aud_labelconnector, aud_type, aud_sourcetype, aud_length,
    aud_originallength, aud_precision, aud_pattern, aud_comment, aud_defaultvalue, aud_key,
    aud_nullable, aud_usefulcolumn, exec_date
FROM aud_metadata
WHERE aud_columnname NOT IN ('errorCode', 'errorMessage')
    AND aud_componentvalue || aud_connector || aud_namecomponentview IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY
    nameproject, namejob, aud_componentvalue, aud_connector, aud_namecomponentview,
    aud_columnname)
