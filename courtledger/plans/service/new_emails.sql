SELECT email FROM signups WHERE email IS NOT NULL EXCEPT SELECT email FROM api_keys
