WITH pinned AS (SELECT page_id, site_id, 2 AS site_order FROM site_page WHERE title = 'Project Site Migration')
SELECT page_id, site_id, site_order FROM pinned
