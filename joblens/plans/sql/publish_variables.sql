-- The plain-mapper variables that a database must give back.
SELECT row_id, nameproject, namejob, aud_componentvalue, aud_var, aud_namevar, aud_expressionvar
FROM aud_vartable
WHERE aud_componentname = 'tMap'
