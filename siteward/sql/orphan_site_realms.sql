SELECT realm_key, realm_id, split_part(substr(realm_id, 7), '/', 1) AS site_part FROM realm
WHERE starts_with(realm_id, '/site/') AND split_part(substr(realm_id, 7), '/', 1) NOT IN (SELECT site_id FROM site)
