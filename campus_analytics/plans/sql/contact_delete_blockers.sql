SELECT student_id, contact_id FROM students
WHERE contact_id IN (SELECT contact_id FROM contacts WHERE email IS NULL)
