WITH {accepted},
first_terms AS (SELECT student_id, min(period) AS cohort FROM accepted GROUP BY student_id),
sizes AS (SELECT cohort, count(*) AS cohort_students FROM first_terms GROUP BY cohort)
SELECT cohort, period,
  2 * (left(period, 2)::BIGINT - left(cohort, 2)::BIGINT) + right(period, 1)::BIGINT - right(cohort, 1)::BIGINT AS terms_since,
  count(DISTINCT student_id) AS students, any_value(cohort_students) AS cohort_students,
  count(DISTINCT student_id) / any_value(cohort_students) AS retention
FROM accepted JOIN first_terms USING (student_id) JOIN sizes USING (cohort)
GROUP BY cohort, period
