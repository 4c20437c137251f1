WITH {accepted}
SELECT s.student_id, s.first_name || ' ' || s.last_name AS full_name
FROM students s
WHERE coalesce(s.active, true) AND s.student_id NOT IN (SELECT student_id FROM accepted)
