SELECT site_id, user_id, consent_time FROM site_delete_choice
