SELECT u.user_id, u.eid FROM user_id_map u
WHERE NOT EXISTS (SELECT 1 FROM site s WHERE s.type = 'myworkspace'
                  AND (s.site_id = '~' || u.user_id OR s.site_id = '~' || u.eid))
