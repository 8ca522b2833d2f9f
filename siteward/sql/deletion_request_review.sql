SELECT c.site_id, count(DISTINCT c.user_id) AS requesters, max(c.consent_time) AS last_consent,
       c.site_id IN (SELECT site_id FROM site) AS is_site,
       (SELECT max(published) FROM site s WHERE s.site_id = c.site_id) AS published,
       (SELECT count(DISTINCT u.user_id) FROM site_user u WHERE u.site_id = c.site_id) AS members
FROM site_delete_choice c GROUP BY c.site_id
