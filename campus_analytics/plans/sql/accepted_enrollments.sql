WITH v AS (
  SELECT e.student_id, e.course_id, upper(trim(e.period, ' ')) AS period, e.enrolled_at, e.loaded_at
  FROM enrollments e
  WHERE regexp_full_match(upper(trim(e.period, ' ')), '[12][0-9]S[12]')
    AND e.student_id IN (SELECT student_id FROM students)
    AND e.course_id IN (SELECT course_id FROM courses)
)
SELECT student_id, course_id, period, enrolled_at, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id, course_id, period ORDER BY loaded_at, enrolled_at) AS rn
  FROM v) WHERE rn = 1
