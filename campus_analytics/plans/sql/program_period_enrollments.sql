WITH {accepted}
SELECT s.program_id, a.period, count(*)::BIGINT AS enrollments, count(DISTINCT a.student_id)::BIGINT AS students
FROM accepted a JOIN students s USING (student_id)
WHERE s.program_id IN (SELECT program_id FROM programs)
GROUP BY s.program_id, a.period
