-- The seen state after a save and load: unchanged.
SELECT key, etag FROM seen_state
