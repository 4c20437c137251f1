WITH program_map AS (
  SELECT program_id AS old, min(program_id) OVER (PARTITION BY lower(rtrim(program_name, ' '))) AS kept
  FROM programs WHERE program_name IS NOT NULL),
course_map AS (
  SELECT course_id AS old, min(course_id) OVER (PARTITION BY lower(rtrim(course_name, ' '))) AS kept
  FROM courses WHERE course_name IS NOT NULL),
relinked AS (
  SELECT e.student_id, coalesce(c.kept, e.course_id) AS course_id, upper(trim(e.period, ' ')) AS period, e.enrolled_at, e.loaded_at
  FROM enrollments e LEFT JOIN course_map c ON c.old = e.course_id
  WHERE e.course_id IN (SELECT course_id FROM courses)),
first_rows AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, course_id, period ORDER BY loaded_at, enrolled_at) AS rn
  FROM relinked WHERE regexp_full_match(period, '[12][0-9]S[12]'))
SELECT f.student_id, coalesce(p.kept, s.program_id) AS program_id, f.course_id, f.period, f.enrolled_at, f.loaded_at
FROM first_rows f JOIN students s USING (student_id) LEFT JOIN program_map p ON p.old = s.program_id
WHERE f.rn = 1
