SELECT entry_id, month, project, income FROM project_income ORDER BY month ASC NULLS FIRST, income DESC NULLS LAST, entry_id
