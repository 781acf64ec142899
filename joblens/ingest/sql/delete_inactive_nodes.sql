-- The parameters of components that are not switched off.
WITH switched_off AS (
    SELECT * FROM aud_elementnode
    WHERE aud_nameelementnode = 'ACTIVATE' AND aud_valueelementnode = 'false'
)
SELECT * FROM aud_elementnode
ANTI JOIN switched_off USING (nameproject, namejob, aud_componentvalue)
