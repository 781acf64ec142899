-- The number of distinct input tables of each mapper.
SELECT nameproject, namejob, aud_componentvalue AS component, aud_componentname AS mapper_type,
    count(DISTINCT aud_namerowinput) AS nb_input
FROM aud_inputtable
WHERE aud_componentname IN ('tMap', 'tXMLMap') AND aud_componentvalue IS NOT NULL
GROUP BY ALL
