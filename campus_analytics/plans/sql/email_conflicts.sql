WITH k AS (SELECT student_id, lower(rtrim(email, ' ')) AS email_key FROM students)
SELECT student_id, email_key FROM k
WHERE (email_key IS NULL AND (SELECT count(*) FROM k WHERE email_key IS NULL) > 1)
   OR email_key IN (SELECT email_key FROM k WHERE email_key IS NOT NULL GROUP BY email_key HAVING count(*) > 1)
