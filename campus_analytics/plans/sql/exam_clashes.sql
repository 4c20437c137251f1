WITH {accepted}
SELECT a.period, a.course_id AS course_a, b.course_id AS course_b, count(*) AS students
FROM accepted a JOIN accepted b ON a.student_id = b.student_id AND a.period = b.period AND a.course_id < b.course_id
GROUP BY ALL
