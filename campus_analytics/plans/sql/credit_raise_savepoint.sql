SELECT course_id, course_name,
       CAST(CASE WHEN course_id <= 3 THEN credits + 1 ELSE credits END AS SMALLINT) AS credits, course_code
FROM courses
