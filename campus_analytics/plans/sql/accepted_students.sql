WITH v AS (
  SELECT * FROM students s
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND age IS NOT NULL
    AND length(first_name) + length(regexp_replace(first_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 60
    AND length(last_name) + length(regexp_replace(last_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 60
    AND coalesce(length(email) + length(regexp_replace(email, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0) <= 120
    AND age BETWEEN 16 AND 255
    AND (program_id IS NULL OR program_id IN (SELECT program_id FROM programs))
    AND (contact_id IS NULL OR contact_id IN (SELECT contact_id FROM contacts)))
SELECT student_id, first_name, last_name, email, age, coalesce(active, true) AS active, program_id, contact_id,
       first_name || ' ' || last_name AS full_name, created_at
FROM v WHERE v.email IS NULL OR NOT EXISTS (
  SELECT 1 FROM v w WHERE w.email IS NOT NULL AND lower(rtrim(w.email, ' ')) = lower(rtrim(v.email, ' '))
    AND (w.created_at < v.created_at OR (w.created_at = v.created_at AND w.student_id < v.student_id)))
