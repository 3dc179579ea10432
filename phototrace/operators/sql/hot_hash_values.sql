-- The ten original-hash values held by the most images (ties: smaller hex first).
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY line_no DESC) AS rn
                 FROM hash_index WHERE image_name IS NOT NULL) WHERE rn = 1
), g AS (
  SELECT lower(original_hash) AS hash, count(*)::BIGINT AS images
  FROM c WHERE regexp_full_match(original_hash, '[0-9a-fA-F]{16}') GROUP BY 1
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY images DESC, hash)::INTEGER AS rank, hash, images FROM g
) WHERE rank <= 10
