-- Image pairs a < b whose original hashes differ in at most 5 bits.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY line_no DESC) AS rn
                 FROM hash_index WHERE image_name IS NOT NULL) WHERE rn = 1
),
cells AS (
  SELECT image_name, job_number, hash_key, ('0x' || v)::UBIGINT AS h
  FROM (UNPIVOT c ON COLUMNS('.*_hash$') INTO NAME hash_key VALUE v)
  WHERE regexp_full_match(v, '[0-9a-fA-F]{16}')
)
SELECT a.image_name AS image_a, b.image_name AS image_b, bit_count(xor(a.h, b.h))::INTEGER AS distance
FROM cells a, cells b WHERE a.hash_key = 'original_hash' AND b.hash_key = 'original_hash' AND a.image_name < b.image_name AND bit_count(xor(a.h, b.h)) <= 5
