SELECT lower(rtrim(first_name || ' ' || last_name, ' ')) AS name_key, student_id, first_name || ' ' || last_name AS full_name
FROM students
