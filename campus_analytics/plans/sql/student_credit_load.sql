WITH {accepted}
SELECT a.student_id, a.period, count(*)::BIGINT AS courses, sum(c.credits)::BIGINT AS credits
FROM accepted a JOIN courses c USING (course_id)
GROUP BY a.student_id, a.period
