WITH nxt AS (SELECT coalesce(max(course_code) + 1, 1000) AS n FROM courses)
SELECT course_id, coalesce(course_code,
  (SELECT n FROM nxt) + row_number() OVER (PARTITION BY course_code IS NULL ORDER BY course_id) - 1)::BIGINT AS course_code
FROM courses
