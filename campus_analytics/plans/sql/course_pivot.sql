WITH {accepted}
SELECT a.course_id, c.course_name,
       count(*) FILTER (WHERE a.period = '24S1')::BIGINT AS period_24s1,
       count(*) FILTER (WHERE a.period = '24S2')::BIGINT AS period_24s2,
       count(*) FILTER (WHERE a.period = '25S1')::BIGINT AS period_25s1
FROM accepted a JOIN courses c USING (course_id)
GROUP BY a.course_id, c.course_name
