SELECT student_id, 'first_name' AS column_name FROM students WHERE first_name IS NULL
UNION ALL SELECT student_id, 'last_name' FROM students WHERE last_name IS NULL
UNION ALL SELECT student_id, 'age' FROM students WHERE age IS NULL
