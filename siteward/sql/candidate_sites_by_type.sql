SELECT site_id, type FROM site WHERE type IN ('specialized_projects', 'project', 'course')
