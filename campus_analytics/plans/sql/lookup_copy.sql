WITH {accepted}
SELECT course_id, period, student_id FROM accepted
