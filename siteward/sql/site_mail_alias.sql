SELECT site_id, min(alias) AS alias FROM site_alias GROUP BY site_id
