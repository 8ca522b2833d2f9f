WITH typed AS (
  SELECT site_id, type FROM site WHERE type IN ('specialized_projects', 'project', 'course')
),
own AS (
  SELECT t.site_id, t.type, r.realm_key FROM typed t JOIN realm r ON r.realm_id = '/site/' || t.site_id
),
chosen AS (
  SELECT o.site_id, o.realm_key, coalesce(tt.realm_key, gt.realm_key) AS template_key
  FROM own o
  LEFT JOIN realm tt ON tt.realm_id = '!site.template.' || o.type
  LEFT JOIN realm gt ON gt.realm_id = '!site.template'
  WHERE coalesce(tt.realm_key, gt.realm_key) IS NOT NULL
),
expected AS (
  SELECT DISTINCT c.site_id, c.realm_key, g.role_key, g.function_key
  FROM chosen c JOIN realm_rl_fn g ON g.realm_key = c.template_key
),
actual AS (
  SELECT DISTINCT c.site_id, g.realm_key, g.role_key, g.function_key
  FROM chosen c JOIN realm_rl_fn g ON g.realm_key = c.realm_key
)
SELECT site_id, realm_key, role_key, function_key, 'missing' AS side FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM actual a WHERE a.site_id = e.site_id AND a.realm_key = e.realm_key
                  AND a.role_key = e.role_key AND a.function_key = e.function_key)
UNION ALL
SELECT site_id, realm_key, role_key, function_key, 'extra' AS side FROM actual a
WHERE NOT EXISTS (SELECT 1 FROM expected e WHERE a.site_id = e.site_id AND a.realm_key = e.realm_key
                  AND a.role_key = e.role_key AND a.function_key = e.function_key)
