WITH {accepted},
t AS (SELECT course_id, period, count(*) AS total FROM accepted GROUP BY course_id, period),
p AS (SELECT *, CASE WHEN substr(period, 4, 1) = '2' THEN substr(period, 1, 2) || 'S1'
                     ELSE lpad(CAST(CAST(substr(period, 1, 2) AS INTEGER) - 1 AS VARCHAR), 2, '0') || 'S2' END AS prev
      FROM t)
SELECT p.course_id, p.period, p.total::BIGINT AS total, coalesce(q.total, 0)::BIGINT AS previous_total,
       (p.total - coalesce(q.total, 0))::BIGINT AS change
FROM p LEFT JOIN t q ON q.course_id = p.course_id AND q.period = p.prev
