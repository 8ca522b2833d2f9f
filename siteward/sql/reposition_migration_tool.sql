WITH pinned AS (SELECT page_id, site_id, 2 AS site_order FROM site_page WHERE title = 'Project Site Migration'),
bumped AS (
  SELECT page_id, site_id, 3 AS site_order FROM site_page p
  WHERE site_order = 2 AND title IS NOT NULL AND title <> 'Project Site Migration'
    AND EXISTS (SELECT 1 FROM site_page m WHERE m.site_id = p.site_id AND m.title = 'Project Site Migration')
)
SELECT 'pinned' AS output, count(*) AS n FROM pinned
UNION ALL SELECT 'bumped', count(*) FROM bumped
