SELECT student_id, lower(trim(language, ' ')) AS language, count(DISTINCT upper(trim(level, ' ')))::BIGINT AS levels
FROM student_languages WHERE level IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT upper(trim(level, ' '))) > 1
