WITH ws AS (SELECT s.site_id FROM site s WHERE s.type = 'myworkspace'
       AND EXISTS (SELECT 1 FROM user_id_map u WHERE s.site_id = '~' || u.user_id OR s.site_id = '~' || u.eid))
SELECT site_id FROM ws
