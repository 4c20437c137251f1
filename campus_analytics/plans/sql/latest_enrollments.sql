WITH {accepted}
SELECT a.student_id, a.course_id, s.first_name || ' ' || s.last_name AS full_name, c.course_name, a.period
FROM accepted a
JOIN students s USING (student_id)
JOIN courses c USING (course_id)
WHERE a.period = (SELECT max(b.period) FROM accepted b WHERE b.student_id = a.student_id)
