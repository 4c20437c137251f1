SELECT * FROM students WHERE coalesce(active, true)
