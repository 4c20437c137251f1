SELECT student_id,
       CASE WHEN last_name IS NULL THEN NULL ELSE regexp_extract(trim(last_name, ' '), '^[^ ]*') END AS paternal,
       CASE WHEN strpos(trim(last_name, ' '), ' ') = 0 THEN NULL
            ELSE regexp_replace(trim(last_name, ' '), '^[^ ]* +', '') END AS maternal
FROM students
