WITH {accepted}
SELECT course_id, count(*)::BIGINT AS total FROM accepted GROUP BY course_id
