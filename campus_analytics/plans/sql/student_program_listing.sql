SELECT s.student_id, s.first_name, s.last_name, s.program_id, p.program_name
FROM students s LEFT JOIN programs p ON p.program_id = s.program_id
