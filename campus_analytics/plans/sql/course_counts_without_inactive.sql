WITH {accepted}
SELECT a.course_id, count(*)::BIGINT AS total FROM accepted a
WHERE a.student_id NOT IN (SELECT student_id FROM students WHERE active = false)
GROUP BY a.course_id
