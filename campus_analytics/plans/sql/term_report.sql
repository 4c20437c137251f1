WITH remaining AS (
  SELECT DISTINCT e.student_id, e.course_id, upper(trim(e.period, ' ')) AS period
  FROM enrollments e
  WHERE regexp_full_match(upper(trim(e.period, ' ')), '[12][0-9]S[12]')
    AND e.student_id IN (SELECT student_id FROM students)
    AND e.course_id IN (SELECT course_id FROM courses)
    AND NOT EXISTS (
      SELECT 1 FROM enrollment_deletions d
      WHERE d.student_id = e.student_id AND d.course_id = e.course_id
        AND upper(trim(d.period, ' ')) = upper(trim(e.period, ' ')) AND e.loaded_at <= d.deleted_at)
),
loads AS (SELECT period, student_id, count(*) AS n FROM remaining GROUP BY ALL)
SELECT period, sum(n)::BIGINT AS enrollments, count(*) AS students, sum(n) / count(*) AS mean_load, max(n) AS top_load
FROM loads GROUP BY period
