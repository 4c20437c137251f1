SELECT student_id, course_id, period, enrolled_at, loaded_at FROM enrollments
WHERE period IS NOT NULL AND NOT regexp_full_match(upper(trim(period, ' ')), '[12][0-9]S[12]')
