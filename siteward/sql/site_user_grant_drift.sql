WITH g AS (SELECT DISTINCT s.site_id, gr.user_id FROM realm_rl_gr gr JOIN realm r ON r.realm_key = gr.realm_key JOIN site s ON r.realm_id = '/site/' || s.site_id),
m AS (SELECT DISTINCT site_id, user_id FROM site_user)
SELECT site_id, user_id, 'no_site_user' AS side FROM g
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.site_id = g.site_id AND m.user_id = g.user_id)
UNION ALL
SELECT site_id, user_id, 'no_grant' AS side FROM m
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.site_id = m.site_id AND g.user_id = m.user_id)
