SELECT site_id, count(DISTINCT user_id) AS member_count FROM site_user GROUP BY site_id
