SELECT student_id, first_name || ' ' || last_name AS full_name, age, program_id
FROM students WHERE coalesce(active, true)
