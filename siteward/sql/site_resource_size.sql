SELECT site_id, sum(size_bytes) AS resource_size FROM site_resource GROUP BY site_id
