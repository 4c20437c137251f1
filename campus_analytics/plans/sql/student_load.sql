WITH {accepted}
SELECT student_id, period, count(*)::BIGINT AS total_courses FROM accepted GROUP BY student_id, period
