WITH single AS (SELECT site_id FROM site_tool GROUP BY site_id HAVING count(*) = 1 AND max(registration) = 'sakai.rsf.evaluation')
SELECT site_id, 'project' AS old_type, 'evaluation' AS new_type FROM site
WHERE type = 'project' AND site_id IN (SELECT site_id FROM single)
