SELECT site_id, count(*) AS emailmessage_count FROM site_message GROUP BY site_id
