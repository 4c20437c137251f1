WITH filled AS (
  SELECT row_no, languages,
    CASE WHEN list_contains(named_columns, 'first_name') THEN first_name END AS first_name,
    CASE WHEN list_contains(named_columns, 'last_name') THEN last_name END AS last_name,
    CASE WHEN list_contains(named_columns, 'email') THEN email END AS email,
    CASE WHEN list_contains(named_columns, 'age') THEN age END AS age,
    CASE WHEN list_contains(named_columns, 'active') THEN active ELSE true END AS active,
    CASE WHEN list_contains(named_columns, 'program_id') THEN program_id END AS program_id
  FROM new_student_rows),
valid AS (
  SELECT *, lower(rtrim(email, ' ')) AS email_key FROM filled
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND active IS NOT NULL AND age BETWEEN 16 AND 255
    AND length(first_name) + length(regexp_replace(first_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 60
    AND length(last_name) + length(regexp_replace(last_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 60
    AND coalesce(length(email) + length(regexp_replace(email, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0) <= 120
    AND (program_id IS NULL OR program_id IN (SELECT program_id FROM programs))
    AND (email IS NULL OR lower(rtrim(email, ' ')) NOT IN (SELECT lower(rtrim(email, ' ')) FROM students WHERE email IS NOT NULL))),
admitted AS (
  SELECT *, (SELECT coalesce(max(student_id), 0) FROM students) + row_number() OVER (ORDER BY row_no) AS student_id
  FROM (SELECT * FROM valid QUALIFY email IS NULL OR row_number() OVER (PARTITION BY email_key ORDER BY row_no) = 1)),
entries AS (SELECT student_id, unnest(languages) AS e FROM admitted),
clean AS (
  SELECT student_id, lower(trim(e.language, ' ')) AS language, upper(trim(e.level, ' ')) AS level
  FROM entries WHERE e.language IS NOT NULL AND e.level IS NOT NULL)
SELECT student_id, language, min(level) AS level FROM clean
WHERE length(language) <= 40 AND length(level) <= 20
GROUP BY student_id, language HAVING count(DISTINCT level) = 1
