WITH given AS (SELECT max(course_code) AS high, count(*) FILTER (course_code IS NULL) AS missing FROM courses)
SELECT program_id, program_name,
  ((SELECT coalesce(high, 999) + missing FROM given) + row_number() OVER (ORDER BY program_id))::BIGINT AS program_code, created_at
FROM programs
