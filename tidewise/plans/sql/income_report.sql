WITH cells AS (
  SELECT m.month, p.project,
         (SELECT coalesce(sum(income), 0) FROM project_income i WHERE i.month = m.month AND i.project = p.project)::BIGINT AS income
  FROM (SELECT DISTINCT month FROM project_income WHERE month IS NOT NULL) m, (SELECT DISTINCT project FROM project_income) p
)
SELECT month, project, income, (sum(income) OVER (PARTITION BY project ORDER BY month))::BIGINT AS running_income FROM cells
