WITH req AS (
  SELECT DISTINCT first_name || ' ' || last_name AS request FROM (SELECT * FROM students ORDER BY student_id LIMIT 5)
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL)
SELECT r.request, s.student_id, s.first_name || ' ' || s.last_name AS full_name
FROM req r JOIN students s ON lower(rtrim(r.request, ' ')) = lower(rtrim(s.first_name || ' ' || s.last_name, ' '))
