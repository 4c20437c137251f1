WITH n AS (
  SELECT student_id, lower(trim(language, ' ')) AS language, upper(trim(level, ' ')) AS level FROM student_languages
  WHERE student_id IN (SELECT student_id FROM students) AND level IS NOT NULL
    AND length(lower(trim(language, ' '))) <= 40 AND length(upper(trim(level, ' '))) <= 20)
SELECT student_id, language, min(level) AS level FROM n GROUP BY student_id, language
HAVING count(DISTINCT level) = 1
