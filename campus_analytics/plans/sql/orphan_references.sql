SELECT 'students' AS child_table, 'program_id' AS child_column, program_id AS missing_id, count(*)::BIGINT AS rows
FROM students WHERE program_id IS NOT NULL AND program_id NOT IN (SELECT program_id FROM programs) GROUP BY 3
UNION ALL SELECT 'students', 'contact_id', contact_id, count(*) FROM students
WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM contacts) GROUP BY 3
UNION ALL SELECT 'enrollments', 'student_id', student_id, count(*) FROM enrollments
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students) GROUP BY 3
UNION ALL SELECT 'enrollments', 'course_id', course_id, count(*) FROM enrollments
WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses) GROUP BY 3
UNION ALL SELECT 'student_languages', 'student_id', student_id, count(*) FROM student_languages
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students) GROUP BY 3
UNION ALL SELECT 'student_socials', 'student_id', student_id, count(*) FROM student_socials
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students) GROUP BY 3
