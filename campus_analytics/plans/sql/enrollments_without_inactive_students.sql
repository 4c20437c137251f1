SELECT student_id, course_id, period, enrolled_at, loaded_at FROM enrollments
WHERE student_id NOT IN (SELECT student_id FROM students WHERE active = false)
