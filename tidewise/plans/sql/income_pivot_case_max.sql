SELECT month, max(CASE WHEN project = 'p01' THEN income ELSE 0 END)::INTEGER AS p01, max(CASE WHEN project = 'p02' THEN income ELSE 0 END)::INTEGER AS p02, max(CASE WHEN project = 'p03' THEN income ELSE 0 END)::INTEGER AS p03, max(CASE WHEN project = 'p04' THEN income ELSE 0 END)::INTEGER AS p04, max(CASE WHEN project = 'p05' THEN income ELSE 0 END)::INTEGER AS p05, max(CASE WHEN project = 'p06' THEN income ELSE 0 END)::INTEGER AS p06, max(CASE WHEN project = 'p07' THEN income ELSE 0 END)::INTEGER AS p07, max(CASE WHEN project = 'p08' THEN income ELSE 0 END)::INTEGER AS p08, max(CASE WHEN project = 'p09' THEN income ELSE 0 END)::INTEGER AS p09, max(CASE WHEN project = 'p10' THEN income ELSE 0 END)::INTEGER AS p10 FROM project_income GROUP BY month
