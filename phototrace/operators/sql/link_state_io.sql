-- The link state after a save and load; absent fields load as empty text.
SELECT key, coalesce(url, '') AS url, coalesce(generated_at, '') AS generated_at, coalesce(expires_at, '') AS expires_at FROM link_state
