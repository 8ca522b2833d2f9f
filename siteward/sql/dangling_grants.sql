SELECT * FROM (
  SELECT g.realm_key, g.role_key, g.function_key,
         NOT EXISTS (SELECT 1 FROM realm r WHERE r.realm_key = g.realm_key) AS no_realm,
         NOT EXISTS (SELECT 1 FROM realm_role r WHERE r.role_key = g.role_key) AS no_role,
         NOT EXISTS (SELECT 1 FROM realm_function f WHERE f.function_key = g.function_key) AS no_function
  FROM realm_rl_fn g
) WHERE no_realm OR no_role OR no_function
