-- Probe and stored hashes with equal 64-bit values, across all variant pairs.
WITH cells AS (
  SELECT filepath, filename, hash_key, ('0x' || v)::UBIGINT AS h
  FROM (UNPIVOT legacy_hashes ON COLUMNS('.*_hash$') INTO NAME hash_key VALUE v)
  WHERE regexp_full_match(v, '[0-9a-fA-F]{16}')
)
SELECT p.filepath AS test_filepath, p.filename AS test_filename, s.filepath AS db_filepath,
       s.filename AS db_filename, p.hash_key AS test_hash_key, s.hash_key AS db_hash_key,
       'Exact' AS match_level, 0::INTEGER AS distance, 1.0::DOUBLE AS similarity
FROM cells p JOIN cells s ON p.h = s.h
WHERE starts_with(p.filepath, '/mnt/field-photos/incoming/') AND starts_with(s.filepath, '/mnt/field-photos/reference/')
