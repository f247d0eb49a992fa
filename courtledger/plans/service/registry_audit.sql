SELECT key_id, 'no_email' AS issue FROM api_keys WHERE email IS NULL
UNION
SELECT a.key_id, 'repeated_email'
FROM api_keys AS a JOIN api_keys AS b ON a.email = b.email AND a.key_id <> b.key_id
UNION
SELECT a.key_id, 'email_variant'
FROM api_keys AS a
JOIN api_keys AS b ON lower(trim(a.email, ' ')) = lower(trim(b.email, ' ')) AND a.email <> b.email
UNION
SELECT a.key_id, 'shared_key'
FROM api_keys AS a JOIN api_keys AS b ON a.api_key = b.api_key AND a.key_id <> b.key_id
UNION
SELECT key_id, 'bad_key' FROM api_keys WHERE NOT regexp_full_match(api_key, '[A-Za-z0-9]{30,40}')
UNION
SELECT key_id, 'unused' FROM api_keys ANTI JOIN api_calls USING (api_key)
