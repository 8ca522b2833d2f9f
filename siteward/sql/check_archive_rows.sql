SELECT * FROM (
  SELECT realm_key, user_id, role_key, active, provided,
         (user_id IS NULL OR length(user_id) > 99) AS bad_user_id,
         (active IS NOT NULL AND active NOT IN ('0', '1')) AS bad_active,
         (provided IS NOT NULL AND provided NOT IN ('0', '1')) AS bad_provided
  FROM realm_rl_gr
) WHERE bad_user_id OR bad_active OR bad_provided OR realm_key IS NULL OR role_key IS NULL
