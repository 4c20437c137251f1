WITH {accepted}
SELECT period, count(*)::BIGINT AS total_enrollments FROM accepted GROUP BY period
