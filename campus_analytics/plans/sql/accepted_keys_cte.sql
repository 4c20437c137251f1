-- Accepted enrollment keys: normalized valid period, known student and course, one per key.
accepted AS (
  SELECT DISTINCT e.student_id, e.course_id, upper(trim(e.period, ' ')) AS period
  FROM enrollments e
  WHERE regexp_full_match(upper(trim(e.period, ' ')), '[12][0-9]S[12]')
    AND e.student_id IN (SELECT student_id FROM students)
    AND e.course_id IN (SELECT course_id FROM courses)
)
