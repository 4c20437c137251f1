WITH {accepted},
k AS (SELECT course_id, count(*) AS total FROM accepted GROUP BY course_id)
SELECT row_number() OVER (ORDER BY total DESC, course_id)::BIGINT AS position, course_id, total::BIGINT AS total
FROM k ORDER BY total DESC, course_id LIMIT 10
