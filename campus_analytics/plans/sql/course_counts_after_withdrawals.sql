WITH enrolled AS (
  SELECT student_id, course_id, upper(trim(period, ' ')) AS period, max(loaded_at) AS loaded_at
  FROM enrollments
  WHERE regexp_full_match(upper(trim(period, ' ')), '[12][0-9]S[12]')
    AND student_id IN (SELECT student_id FROM students)
    AND course_id IN (SELECT course_id FROM courses)
  GROUP BY ALL
), withdrawn AS (
  SELECT student_id, course_id, upper(trim(period, ' ')) AS period, max(deleted_at) AS deleted_at
  FROM enrollment_deletions GROUP BY ALL
)
SELECT course_id, count(*)::BIGINT AS total
FROM enrolled LEFT JOIN withdrawn USING (student_id, course_id, period)
WHERE deleted_at IS NULL OR loaded_at > deleted_at
GROUP BY course_id
