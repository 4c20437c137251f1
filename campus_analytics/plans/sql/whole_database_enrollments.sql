WITH loaded_programs AS (
  SELECT p.program_id, p.program_name FROM programs p
  WHERE length(p.program_name) + length(regexp_replace(p.program_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 80
    AND NOT EXISTS (SELECT 1 FROM programs q WHERE lower(rtrim(q.program_name, ' ')) = lower(rtrim(p.program_name, ' '))
                    AND q.program_id < p.program_id)
),
loaded_contacts AS (
  WITH v AS (
    SELECT contact_id, email, phone FROM contacts
    WHERE coalesce(length(email) + length(regexp_replace(email, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0) <= 120
      AND coalesce(length(phone), 0) <= 20)
  SELECT v.* FROM v WHERE v.email IS NULL OR NOT EXISTS (
    SELECT 1 FROM v w WHERE w.email IS NOT NULL AND lower(rtrim(w.email, ' ')) = lower(rtrim(v.email, ' '))
                        AND w.contact_id < v.contact_id)
),
loaded_courses AS (
  WITH v AS (
    SELECT course_id, course_name, credits, course_code FROM courses
    WHERE length(course_name) + length(regexp_replace(course_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 100
      AND credits BETWEEN 1 AND 10)
  SELECT v.* FROM v WHERE NOT EXISTS (
    SELECT 1 FROM v w WHERE lower(rtrim(w.course_name, ' ')) = lower(rtrim(v.course_name, ' ')) AND w.course_id < v.course_id)
),
loaded_students AS (
  WITH v AS (
    SELECT * FROM students s
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND age IS NOT NULL
      AND length(first_name) + length(regexp_replace(first_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 60
      AND length(last_name) + length(regexp_replace(last_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 60
      AND coalesce(length(email) + length(regexp_replace(email, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0) <= 120
      AND age BETWEEN 16 AND 255
      AND (program_id IS NULL OR program_id IN (SELECT program_id FROM loaded_programs))
      AND (contact_id IS NULL OR contact_id IN (SELECT contact_id FROM loaded_contacts)))
  SELECT student_id, first_name, last_name, email, age, coalesce(active, true) AS active, program_id, contact_id,
         first_name || ' ' || last_name AS full_name, created_at
  FROM v WHERE v.email IS NULL OR NOT EXISTS (
    SELECT 1 FROM v w WHERE w.email IS NOT NULL AND lower(rtrim(w.email, ' ')) = lower(rtrim(v.email, ' '))
      AND (w.created_at < v.created_at OR (w.created_at = v.created_at AND w.student_id < v.student_id)))
),
loaded_enrollments AS (
  WITH v AS (
    SELECT e.student_id, e.course_id, upper(trim(e.period, ' ')) AS period, e.enrolled_at, e.loaded_at
    FROM enrollments e
    WHERE regexp_full_match(upper(trim(e.period, ' ')), '[12][0-9]S[12]')
      AND e.student_id IN (SELECT student_id FROM loaded_students)
      AND e.course_id IN (SELECT course_id FROM loaded_courses)
  )
  SELECT student_id, course_id, period, enrolled_at, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id, course_id, period ORDER BY loaded_at, enrolled_at) AS rn
    FROM v) WHERE rn = 1
)
SELECT * FROM loaded_enrollments
