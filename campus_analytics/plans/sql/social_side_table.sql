SELECT DISTINCT student_id, twitter, instagram FROM student_socials
WHERE student_id IN (SELECT student_id FROM students)
  AND coalesce(length(twitter), 0) <= 50 AND coalesce(length(instagram), 0) <= 50
  AND (twitter IS NOT NULL OR instagram IS NOT NULL)
