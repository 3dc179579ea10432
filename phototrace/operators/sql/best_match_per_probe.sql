-- For each probe image, the closest stored image within 5 bits (ties: least path).
WITH cells AS (
  SELECT filepath, hash_key, ('0x' || v)::UBIGINT AS h
  FROM (UNPIVOT legacy_hashes ON COLUMNS('.*_hash$') INTO NAME hash_key VALUE v)
  WHERE regexp_full_match(v, '[0-9a-fA-F]{16}')
),
pairs AS (
  SELECT p.filepath AS test_filepath, s.filepath AS db_filepath, bit_count(xor(p.h, s.h))::INTEGER AS distance
  FROM cells p, cells s
  WHERE starts_with(p.filepath, '/mnt/field-photos/incoming/') AND starts_with(s.filepath, '/mnt/field-photos/reference/') AND bit_count(xor(p.h, s.h)) <= 5
)
SELECT test_filepath, db_filepath, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY test_filepath ORDER BY distance, db_filepath) AS rn FROM pairs
) WHERE rn = 1
