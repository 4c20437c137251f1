SELECT course_id, course_name FROM courses WHERE contains(lower(course_name), 'data')
