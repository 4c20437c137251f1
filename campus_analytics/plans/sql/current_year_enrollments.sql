WITH {accepted}
SELECT course_id, count(*)::BIGINT AS total FROM accepted
WHERE 2000 + CAST(substr(period, 1, 2) AS INTEGER) = 2025
GROUP BY course_id
