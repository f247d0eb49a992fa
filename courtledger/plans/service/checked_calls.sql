-- The call log with whether each key is registered, and the time of the call in UTC.
SELECT *, make_timestamp(epoch_us(called_at)) AS utc_time,
    EXISTS (FROM api_keys WHERE api_keys.api_key = api_calls.api_key) AS is_valid
FROM api_calls
