WITH {accepted},
load AS (SELECT student_id, period, count(*) AS courses FROM accepted GROUP BY student_id, period)
SELECT l.student_id,
       s.first_name || ' ' || s.last_name AS full_name,
       l.period,
       l.courses::BIGINT AS courses,
       dense_rank() OVER (PARTITION BY l.period ORDER BY l.courses DESC)::BIGINT AS load_rank,
       coalesce(lag(l.courses) OVER (PARTITION BY l.student_id ORDER BY l.period), 0)::BIGINT AS previous_load
FROM load l JOIN students s USING (student_id)
