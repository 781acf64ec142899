-- The parameters that name data, without Java string syntax.
SELECT * EXCLUDE (row_id) REPLACE (
    replace(replace(replace(aud_valueelementnode, '"', ''), '`', ''), '+', ' ')
    AS aud_valueelementnode)
FROM aud_elementnode
WHERE aud_nameelementnode
    IN ('DBNAME', 'TYPE', 'QUERY', 'TABLE', 'FILENAME', 'TEMPDIR', 'sql', 'query')
