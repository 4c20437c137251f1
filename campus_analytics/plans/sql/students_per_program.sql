SELECT p.program_id, p.program_name,
       count(s.student_id)::BIGINT AS students,
       count(s.student_id) FILTER (WHERE coalesce(s.active, true))::BIGINT AS active_students
FROM programs p LEFT JOIN students s ON s.program_id = p.program_id
GROUP BY p.program_id, p.program_name
