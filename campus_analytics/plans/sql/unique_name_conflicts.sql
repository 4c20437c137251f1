WITH p AS (SELECT program_id AS row_id, lower(rtrim(program_name, ' ')) AS name_key FROM programs),
c AS (SELECT course_id AS row_id, lower(rtrim(course_name, ' ')) AS name_key FROM courses)
SELECT 'programs' AS table_name, row_id, name_key FROM p
WHERE name_key IN (SELECT name_key FROM p GROUP BY name_key HAVING count(*) > 1)
UNION ALL
SELECT 'courses', row_id, name_key FROM c WHERE name_key IN (SELECT name_key FROM c GROUP BY name_key HAVING count(*) > 1)
