-- Each job's newest file by numeric version and by version as text.
WITH named AS (
    SELECT file_path, unnest(regexp_extract(file_path, '/([^./]+)\.([^/]+)_([^_/]+)\.item$',
        ['nameproject', 'namejob', 'version']))
    FROM workspace_files
    WHERE split_part(file_path, '/', 2) = 'process'
), ranked AS (
    SELECT *, CASE WHEN regexp_full_match(version, '[0-9]{1,18}(\.[0-9]{1,18})*')
        THEN CAST(string_split(version, '.') AS bigint[]) END AS numbers
    FROM named
    WHERE namejob <> ''
)
SELECT nameproject, namejob, file_path, version, max(version) OVER job AS text_version,
    version <> text_version AS differs, count(*) OVER job AS files
FROM ranked
WINDOW job AS (PARTITION BY nameproject, namejob)
QUALIFY row_number() OVER (job ORDER BY numbers DESC NULLS LAST, version DESC, file_path) = 1
