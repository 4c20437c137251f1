WITH d AS (
  SELECT p.program_id FROM programs p WHERE EXISTS (
    SELECT 1 FROM programs q WHERE lower(rtrim(q.program_name, ' ')) = lower(rtrim(p.program_name, ' '))
      AND q.program_id < p.program_id))
SELECT student_id, CASE WHEN program_id IN (SELECT program_id FROM d) THEN NULL ELSE program_id END AS program_id
FROM students
