SELECT m.month, p.project FROM (SELECT DISTINCT month FROM project_income WHERE month IS NOT NULL) m CROSS JOIN (SELECT DISTINCT project FROM project_income) p
