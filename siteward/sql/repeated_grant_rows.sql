SELECT realm_key, role_key, function_key, count(*) AS copies FROM realm_rl_fn
GROUP BY realm_key, role_key, function_key HAVING count(*) > 1
