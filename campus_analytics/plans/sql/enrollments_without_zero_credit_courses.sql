SELECT student_id, course_id, period, enrolled_at, loaded_at FROM enrollments
WHERE course_id NOT IN (SELECT course_id FROM courses WHERE credits = 0)
