SELECT student_id, course_id, upper(trim(period, ' ')) AS period, count(*)::BIGINT AS copies
FROM enrollments GROUP BY 1, 2, 3
HAVING count(*) > 1 OR upper(trim(period, ' ')) IS NULL
