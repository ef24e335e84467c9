WITH m AS (
  SELECT project, month, coalesce(sum(income), 0)::BIGINT AS total FROM project_income WHERE month IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT *, CASE WHEN total > lag(total) OVER (PARTITION BY project ORDER BY month) THEN 0 ELSE 1 END AS starts FROM m
), r AS (SELECT *, sum(starts) OVER (PARTITION BY project ORDER BY month) AS run FROM b)
SELECT project, min(month) AS first_month, max(month) AS last_month, count(*) AS months, max(total) - min(total) AS growth
FROM r GROUP BY project, run HAVING count(*) > 1
