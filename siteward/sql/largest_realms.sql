SELECT g.realm_key, r.realm_id, g.grant_rows, g.members,
       round(g.grant_rows / (SELECT count(*) FROM realm_rl_gr), 6) AS share
FROM (SELECT realm_key, count(*) AS grant_rows, count(DISTINCT user_id) AS members FROM realm_rl_gr GROUP BY realm_key
      ORDER BY grant_rows DESC, realm_key ASC LIMIT 20) g
LEFT JOIN realm r ON r.realm_key = g.realm_key
ORDER BY g.grant_rows DESC, g.realm_key ASC
