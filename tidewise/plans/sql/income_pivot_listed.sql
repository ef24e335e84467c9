SELECT month, coalesce(sum(income) FILTER (WHERE project = 'p01'), 0)::BIGINT AS p01, coalesce(sum(income) FILTER (WHERE project = 'p02'), 0)::BIGINT AS p02, coalesce(sum(income) FILTER (WHERE project = 'p03'), 0)::BIGINT AS p03, coalesce(sum(income) FILTER (WHERE project = 'p04'), 0)::BIGINT AS p04, coalesce(sum(income) FILTER (WHERE project = 'p05'), 0)::BIGINT AS p05, coalesce(sum(income) FILTER (WHERE project = 'p06'), 0)::BIGINT AS p06, coalesce(sum(income) FILTER (WHERE project = 'p07'), 0)::BIGINT AS p07, coalesce(sum(income) FILTER (WHERE project = 'p08'), 0)::BIGINT AS p08, coalesce(sum(income) FILTER (WHERE project = 'p09'), 0)::BIGINT AS p09, coalesce(sum(income) FILTER (WHERE project = 'p10'), 0)::BIGINT AS p10 FROM project_income GROUP BY month
