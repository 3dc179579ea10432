-- Every valid original hash scored against the placeholder hash 8000000000000000.
WITH d AS (
  SELECT image_name, line_no, bit_count(xor(('0x' || original_hash)::UBIGINT, '0x8000000000000000'::UBIGINT))::INTEGER AS distance
  FROM hash_index WHERE regexp_full_match(original_hash, '[0-9a-fA-F]{16}')
)
SELECT image_name, line_no, distance, 1.0::DOUBLE - distance::DOUBLE / 64.0::DOUBLE AS similarity,
       CASE WHEN distance = 0 THEN 'Exact' ELSE 'Fuzzy, Distance=' || distance::VARCHAR END AS match_level
FROM d
