WITH v AS (
  SELECT course_id, course_name, credits, course_code FROM courses
  WHERE length(course_name) + length(regexp_replace(course_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 100
    AND credits BETWEEN 1 AND 10)
SELECT v.* FROM v WHERE NOT EXISTS (
  SELECT 1 FROM v w WHERE lower(rtrim(w.course_name, ' ')) = lower(rtrim(v.course_name, ' ')) AND w.course_id < v.course_id)
